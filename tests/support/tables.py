"""Synthetic bronze tables for tests."""

import datetime
import random
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quayside.schemas import SHEETS

Rows = Mapping[str, Sequence[dict]]

_SCHEMAS = {sheet.table: to_arrow_schema(sheet.bronze_schema) for sheet in SHEETS}


def at(day_offset: float) -> datetime.datetime:
    """Return the ingestion timestamp `day_offset` days after 2024-01-01 UTC."""
    return datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days=day_offset
    )


def row(loaded: float = 0, file: str = "a.xlsx", **cells: str | None) -> dict:
    return {**cells, "source_file_path": file, "ingestion_timestamp": at(loaded)}


def make_order(order_id: str | None, **overrides) -> dict:
    cells = {
        "order_id": order_id,
        "order_date": "2024-01-01",
        "orig_port": "X",
        "carrier": "K",
        "tpt_day_count": "2",
        "service_level": "STD",
        "ship_ahead_day_count": "0",
        "ship_late_day_count": "0",
        "customer": "C1",
        "product_id": "P1",
        "plant_code": "A",
        "dest_port": "Z",
        "unit_quant": "2",
        "weight": "2",
    }
    return row(**{**cells, **overrides})


def make_tariff_line(
    min_weight: str, max_weight: str, rate: str | None = "1", **overrides
) -> dict:
    cells = {
        "carrier": "K",
        "orig_port": "X",
        "dest_port": "Z",
        "min_weight_quant": min_weight,
        "max_weight_quant": max_weight,
        "service_level": "STD",
        "min_cost": "5",
        "rate": rate,
        "mode_dsc": "AIR",
        "tpt_day_count": "1",
        "carrier_type": "OWN",
    }
    return row(**{**cells, **overrides})


# Small enough to verify by hand. Plants A and B each have a daily capacity of one order;
# plant V is the cheapest but serves only customer C9.
FIVE_ORDERS = {
    "order_list": [
        make_order("10", weight="10", plant_code="B"),
        make_order("11"),
        make_order("12", weight="20", customer="C9", carrier="Q"),
        make_order("13", service_level="PICKUP"),
        make_order("9"),
    ],
    "freight_rates": [
        make_tariff_line("0", "10"),
        make_tariff_line("10", "100", "0.5", mode_dsc="GROUND", tpt_day_count="3"),
    ],
    "plant_ports": [row(plant_code=plant, port="X") for plant in "ABV"],
    "products_per_plant": [row(plant_code=plant, product_id="P1") for plant in "ABV"],
    "wh_costs": [
        row(plant_code=plant, cost_per_unit=cost)
        for plant, cost in zip("ABV", ("1", "2", "0.5"))
    ],
    "wh_capacities": [
        row(plant_code=plant, daily_capacity=capacity)
        for plant, capacity in zip("ABV", "115")
    ],
    "vmi_customers": [row(plant_code="V", customer="C9")],
}


def make_dirty_rows(seed: int = 1) -> Rows:
    """Generate network and order rows with deliberate data quality issues: frequent ties, empty and non-ASCII codes,
    nulls, invalid values, duplicates and skew (one order ID and one date each cover about a third of the orders).
    """
    rng = random.Random(seed)
    plants = [
        "",
        "W10",
        "W9",
        "w100 ",
        "Ｗ",
        "\U0001f3ed",
        "É",
        "NO-PORT",
        "NO-COST",
        "NO-SLOTS",
    ]
    ports = ["X", " y", ""]
    carriers = ["K", "l ", "", "M\t"]
    services = ["STD", "", "fast"]
    products = ["7", "7.0", "", "p'1", "RARE"]
    customers = ["C1", " c1", "ç2", "", 'say "hi",\\\n', "C1\t"]

    def sample_value(
        values: Sequence[str], dirty_values: Sequence[str | None] = (None,)
    ) -> str | None:
        return rng.choice(dirty_values if rng.random() < 0.03 else values)

    def generate_rows(count: int, **columns: Sequence[str]) -> list[dict]:
        return [
            row(
                rng.choice([0, 0, 40]),
                **{name: sample_value(values) for name, values in columns.items()},
            )
            for _ in range(count)
        ]

    invalid_numbers = [
        None,
        "",
        "NaN",
        "Infinity",
        "1,5",
        "3d",
        "0x10",
        "1e999",
        "\t2",
        "-1",
        "٣",
    ]
    orders = [
        make_order(
            sample_value(
                ["77", f"{rng.randrange(400)}", f"{rng.uniform(-5, 400):.1f}"],
                [None, "TMP-1", "1e19", "4.2E1"],
            ),
            order_date=sample_value(
                ["2031-02-28", "2031-03-01T23:30", " 2032-02-29 x"],
                [None, "2031-02-29", "2031-3-1", "0000-01-01"],
            ),
            orig_port=sample_value(ports),
            carrier=sample_value([*carriers, "UNPRICED"]),
            service_level=sample_value(services, [None, "PICKUP"]),
            customer=sample_value(customers),
            product_id=sample_value(products, [None, "UNSTOCKED"]),
            plant_code=sample_value(plants, [None, "UNKNOWN"]),
            dest_port=sample_value(["Z", "X"], [None, "NOWHERE"]),
            tpt_day_count=sample_value(["0", "3.6", "2147483647"], invalid_numbers),
            ship_late_day_count=sample_value(["0", "-0.5", "2"], invalid_numbers),
            unit_quant=sample_value(
                ["1", "2.", "+4"], [*invalid_numbers, "0.9", "2147483648"]
            ),
            weight=sample_value(
                [".5", "10", "1e1", "15", "20", "500"], [*invalid_numbers, "0"]
            ),
            loaded=rng.choice([0, 10, 40, 41]),
            file=rng.choice(["a.xlsx", "A.xlsx", "b (1).xlsx"]),
        )
        for _ in range(900)
    ]
    return {
        "order_list": orders + orders[:30],
        "freight_rates": generate_rows(
            150,
            carrier=carriers,
            orig_port=ports,
            dest_port=["Z", "X"],
            min_weight_quant=["0", "0.0", "10", "20", "-1"],
            max_weight_quant=["10", "10", "20", "100", "0"],
            service_level=services,
            min_cost=["5", "5", "20", "0", "-3"],
            rate=["1", "1.0", "0.5", "0", "-0.25", "on request"],
            mode_dsc=["AIR", "sea", ""],
            tpt_day_count=["1", "1.9", "-2"],
            carrier_type=["OWN", "own ", ""],
        ),
        "plant_ports": generate_rows(
            25, plant_code=[plant for plant in plants if plant != "NO-PORT"], port=ports
        ),
        "products_per_plant": generate_rows(22, plant_code=plants, product_id=products),
        "wh_costs": generate_rows(
            25,
            plant_code=[plant for plant in plants if plant != "NO-COST"],
            cost_per_unit=["1", "0", "-2", "tbd"],
        ),
        "wh_capacities": generate_rows(
            20,
            plant_code=plants[:-1],
            daily_capacity=["3", "8.9", "20", "0", "-1", "no limit"],
        ),
        "vmi_customers": generate_rows(
            5, plant_code=[*plants[:2], "VMI-ONLY"], customer=[*customers, "NO-ORDERS"]
        ),
    }


def frame(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMAS[table]))


def make_bronze_dfs(
    spark: SparkSession, rows: Rows = FIVE_ORDERS, **overrides: Sequence[dict]
) -> dict[str, DataFrame]:
    """Build the seven bronze DataFrames, replacing the rows of any table named in `overrides`."""
    return {
        table: frame(spark, table, overrides.get(table, rows.get(table, [])))
        for table in _SCHEMAS
    }


def write_tables(output_dir: Path, rows: Rows, on_top_of: Path | None = None) -> str:
    for table, schema in _SCHEMAS.items():
        arrow_tables = [pa.Table.from_pylist(rows.get(table, []), schema)]
        if on_top_of:
            arrow_tables.append(
                pq.read_table(on_top_of / f"{table}.parquet").cast(schema)
            )
        pq.write_table(pa.concat_tables(arrow_tables), output_dir / f"{table}.parquet")
    return str(output_dir)
