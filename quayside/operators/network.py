"""Clean the freight rate table and the five warehouse tables that constrain shipping."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.functions.cells import cast_bronze_columns, cast_field_expr
from quayside.functions.frames import (
    aggregate,
    top_row_per_key,
    labelled,
    matching_names_expr,
    row_counts,
    union_all,
)
from quayside.schemas import (
    LINEAGE_COLUMNS,
    NETWORK_SHEETS,
    PLANT_PORTS,
    PRODUCTS_PER_PLANT,
    VMI_CUSTOMERS,
    Sheet,
)


@dataclass(frozen=True)
class Network:
    """The six silver network tables."""

    freight_rates: DataFrame
    plant_ports: DataFrame
    products_per_plant: DataFrame
    wh_costs: DataFrame
    wh_capacities: DataFrame
    vmi_customers: DataFrame


def clean_network(bronze_tables: Mapping[str, DataFrame]) -> Network:
    """Build the silver network tables from the bronze tables of the same names."""
    return Network(
        **{
            sheet.table: clean_table(bronze_tables[sheet.table], sheet)
            for sheet in NETWORK_SHEETS
        }
    )


def clean_table(bronze: DataFrame, sheet: Sheet) -> DataFrame:
    """Cast a network table's columns, drop rows missing a required value, and deduplicate.

    Each plant keeps its latest cost or capacity, with ties going to the greatest value. Freight rates and plant links
    only have exact duplicates removed, keeping the lineage of the latest ingestion. Invalid values
    such as a negative rate are retained and reported by the quality checks.
    """
    return _deduplicate_latest(_usable_rows(bronze, sheet), sheet)


def merge_network_rows(
    network: Network, new_bronze: Mapping[str, DataFrame]
) -> Network:
    """Upsert `new_bronze` into `network`. The result matches a full rebuild from all bronze rows."""

    def merge_table(sheet: Sheet) -> DataFrame:
        return _deduplicate_latest(
            getattr(network, sheet.table).unionByName(
                _usable_rows(new_bronze[sheet.table], sheet)
            ),
            sheet,
        )

    return Network(**{sheet.table: merge_table(sheet) for sheet in NETWORK_SHEETS})


def _deduplicate_latest(df: DataFrame, sheet: Sheet) -> DataFrame:
    return top_row_per_key(
        df, [sheet.key] if sheet.key else sheet.silver_columns, "ingestion_timestamp"
    )


def _usable_rows(bronze: DataFrame, sheet: Sheet) -> DataFrame:
    return cast_bronze_columns(bronze, sheet).dropna(subset=sheet.required_columns)


def quarantined_rows(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the network rows that `clean_table` rejects, with their raw values so they can be corrected."""

    def select_rejected_rows(sheet: Sheet) -> DataFrame:
        null_checks = {
            field.silver_name: f"{cast_field_expr(field)} IS NULL"
            for field in sheet.fields
            if field.required
        }
        raw_entries = ", ".join(
            f"'{column}', {column}" for column in sheet.bronze_columns
        )
        rejected = bronze_tables[sheet.table].filter(" OR ".join(null_checks.values()))
        return rejected.selectExpr(
            f"{matching_names_expr(null_checks)} AS null_columns",
            f"map({raw_entries}) AS cells",
            *LINEAGE_COLUMNS,
        )

    return union_all(
        labelled(select_rejected_rows(sheet), table_name=sheet.table)
        for sheet in NETWORK_SHEETS
    )


def reconcile_row_counts(
    bronze_tables: Mapping[str, DataFrame], quarantined: DataFrame, network: Network
) -> DataFrame:
    """Count each network table's bronze rows and how many were quarantined, deduplicated or kept in silver."""
    silver_tables = vars(network)
    counts = union_all(
        [
            row_counts(
                {name: bronze_tables[name] for name in silver_tables}
            ).withColumnRenamed("row_count", "delivered"),
            row_counts(silver_tables).withColumnRenamed("row_count", "kept"),
            quarantined.selectExpr("table_name", "true AS is_quarantined"),
        ]
    )
    return aggregate(
        counts,
        ["table_name"],
        bronze_rows="sum(delivered)",
        quarantined_rows="count(is_quarantined)",
        duplicate_rows="sum(delivered) - count(is_quarantined) - sum(kept)",
        silver_rows="sum(kept)",
    )


def plant_links(bronze_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct links from plants to ports, products and customers, with their source row counts."""
    links = union_all(
        _usable_rows(bronze_tables[sheet.table], sheet).selectExpr(
            f"'{sheet.table}' AS table_name",
            "plant_code",
            f"{sheet.silver_columns[1]} AS linked_code",
        )
        for sheet in (PLANT_PORTS, PRODUCTS_PER_PLANT, VMI_CUSTOMERS)
    )
    return aggregate(links, links.columns, source_row_count="count(*)")
