"""Synthetic candidate plants for orders, and a sequential reference implementation of greedy assignment."""

import datetime
import random
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Claim(NamedTuple):
    order_date: datetime.date
    order_id: str
    optimized_option_rank: int
    candidate_plant_code: str
    warehouse_daily_order_capacity: int
    total_logistics_cost: float


def day(offset: int) -> datetime.date:
    return datetime.date(2024, 1, 1) + datetime.timedelta(offset)


def random_claims(
    seed: int, days: int, orders: int, plants: int, most_slots: int
) -> list[Claim]:
    """Generate claims for independent days with up to `orders` orders each.

    Costs may be tied or negative, and plants may have no capacity.
    """
    rng, claims = random.Random(seed), []
    order_ids = iter(rng.sample(range(10 * days * orders), days * orders))
    for day_offset in range(days):
        capacities = {
            f"P{plant}": rng.randint(-1, most_slots) for plant in range(plants)
        }
        for _ in range(rng.randint(1, orders)):
            order_id, candidates = str(next(order_ids)), rng.sample(
                sorted(capacities), rng.randint(1, min(3, plants))
            )
            costs = sorted(rng.randint(-2, 12) * 0.1 for _ in candidates)
            claims += [
                Claim(
                    day(day_offset),
                    order_id,
                    1 + 2 * position,
                    plant,
                    capacities[plant],
                    cost,
                )
                for position, (plant, cost) in enumerate(zip(candidates, costs))
            ]
    rng.shuffle(claims)
    return claims


def reference_greedy_assignment(claims: Sequence[Claim]) -> list[Claim]:
    used_capacity, assignments = Counter(), {}
    for claim in sorted(claims):
        plant_day = claim.order_date, claim.candidate_plant_code
        if (
            claim.order_id not in assignments
            and used_capacity[plant_day] < claim.warehouse_daily_order_capacity
        ):
            used_capacity[plant_day] += 1
            assignments[claim.order_id] = claim
    return list(assignments.values())


def make_claims_df(spark: SparkSession, claims: Sequence[Claim]) -> DataFrame:
    types = ("date", "string", "int", "string", "int", "double")
    return spark.createDataFrame(
        claims, ", ".join(map(" ".join, zip(Claim._fields, types)))
    )
