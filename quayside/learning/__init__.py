"""Models trained on order data: late shipments, freight cost, plant demand and customer segments."""
