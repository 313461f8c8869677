"""Schemas of the seven input tables: sheet names, headers, column names and cell types."""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql.types import StringType, StructField, StructType, TimestampType

LINEAGE_COLUMNS = ("source_file_path", "ingestion_timestamp")


class CellType(Enum):
    """The type that a bronze string value is parsed as."""

    TEXT = auto()
    CODE = auto()
    DATE = auto()
    NUMBER = auto()
    WHOLE_NUMBER = auto()


@dataclass(frozen=True)
class Field:
    """A column definition: its sheet header, its bronze name and, if different, its silver name."""

    header: str
    name: str
    cell: CellType = CellType.CODE
    required: bool = True
    renamed_to: str | None = None

    @property
    def silver_name(self) -> str:
        return self.renamed_to or self.name


@dataclass(frozen=True)
class Sheet:
    """A sheet of a delivered workbook and its target table.

    With a `key`, only the latest row per key is kept. Without one, every distinct row is kept.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    key: str | None = None

    @property
    def headers(self) -> list[str]:
        return [field.header for field in self.fields]

    @property
    def bronze_columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def silver_columns(self) -> list[str]:
        return [field.silver_name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.silver_name for field in self.fields if field.required]

    @property
    def bronze_schema(self) -> StructType:
        string_fields = [
            StructField(name, StringType())
            for name in (*self.bronze_columns, "source_file_path")
        ]
        return StructType(
            [*string_fields, StructField("ingestion_timestamp", TimestampType())]
        )


# Sheet names and headers exactly as sites deliver them, in sheet order.
ORDER_LIST = Sheet(
    "OrderList",
    "order_list",
    (
        Field("Order ID", "order_id", CellType.TEXT),
        Field("Order Date", "order_date", CellType.DATE),
        Field("Origin Port", "orig_port", required=False),
        Field("Carrier", "carrier"),
        Field("TPT", "tpt_day_count", CellType.WHOLE_NUMBER, required=False),
        Field("Service Level", "service_level"),
        Field(
            "Ship ahead day count",
            "ship_ahead_day_count",
            CellType.WHOLE_NUMBER,
            required=False,
        ),
        Field(
            "Ship Late Day count",
            "ship_late_day_count",
            CellType.WHOLE_NUMBER,
            required=False,
        ),
        Field("Customer", "customer"),
        Field("Product ID", "product_id"),
        Field("Plant Code", "plant_code"),
        Field("Destination Port", "dest_port"),
        Field("Unit quantity", "unit_quant", CellType.WHOLE_NUMBER),
        Field("Weight", "weight", CellType.NUMBER),
    ),
    key="order_id",
)
FREIGHT_RATES = Sheet(
    "FreightRates",
    "freight_rates",
    (
        Field("Carrier", "carrier"),
        Field("orig_port_cd", "orig_port"),
        Field("dest_port_cd", "dest_port"),
        Field("minm_wgh_qty", "min_weight_quant", CellType.NUMBER),
        Field("max_wgh_qty", "max_weight_quant", CellType.NUMBER),
        Field("svc_cd", "service_level"),
        Field("minimum cost", "min_cost", CellType.NUMBER),
        Field("rate", "rate", CellType.NUMBER),
        Field("mode_dsc", "mode_dsc"),
        Field("tpt_day_cnt", "tpt_day_count", CellType.WHOLE_NUMBER),
        Field("Carrier type", "carrier_type", required=False),
    ),
)
PLANT_PORTS = Sheet(
    "PlantPorts",
    "plant_ports",
    (Field("Plant Code", "plant_code"), Field("Port", "port")),
)
PRODUCTS_PER_PLANT = Sheet(
    "ProductsPerPlant",
    "products_per_plant",
    (Field("Plant Code", "plant_code"), Field("Product ID", "product_id")),
)
WH_COSTS = Sheet(
    "WhCosts",
    "wh_costs",
    (Field("WH", "plant_code"), Field("Cost/unit", "cost_per_unit", CellType.NUMBER)),
    key="plant_code",
)
WH_CAPACITIES = Sheet(
    "WhCapacities",
    "wh_capacities",
    (
        Field("Plant ID", "plant_code"),
        # The trailing space is part of the source header.
        Field(
            "Daily Capacity ",
            "daily_capacity",
            CellType.WHOLE_NUMBER,
            renamed_to="daily_order_capacity",
        ),
    ),
    key="plant_code",
)
VMI_CUSTOMERS = Sheet(
    "VmiCustomers",
    "vmi_customers",
    (Field("Plant Code", "plant_code"), Field("Customers", "customer")),
)

NETWORK_SHEETS = (
    FREIGHT_RATES,
    PLANT_PORTS,
    PRODUCTS_PER_PLANT,
    WH_COSTS,
    WH_CAPACITIES,
    VMI_CUSTOMERS,
)
SHEETS = (ORDER_LIST, *NETWORK_SHEETS)
