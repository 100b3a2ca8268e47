"""Test data builders. All addresses, IDs and malformed values are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbstar.models.classes import CLASSIFICATIONS, Classification
from curbstar.models.facts import build_report_facts
from curbstar.preparation.cleaning import clean_reports
from curbstar.schema import SOURCE_FIELDS, SOURCE_HEADERS
from curbstar.sources.tables import TABLE_SCHEMAS

CLASS_ROWS = {
    "material_classes": [
        ("Garbage", "General", "General"),
        ("Furniture", "Bulk Items", "Bulk"),
        ("Needles", "Hazardous", "Hazardous"),
        ("Boat Hull", "Other", "Other"),
    ],
    "site_classes": [("Sidewalk", "ROW"), ("Front Yard", "Private")],
    "status_classes": [
        ("Closed", "Closed", True),
        ("Duplicate (Closed)", "Duplicate", True),
        ("Duplicate (Open)", "Duplicate", False),
        ("Open", "Open", False),
    ],
    "channel_classes": [("Mobile App", "Digital"), ("Call Center", "Phone")],
}


def source_fields(request_no: int, **changes: str | None) -> dict:
    """Return valid defaults for a report's sixteen source fields, overridden by ``changes``."""
    return {
        "request_id": f"22-{request_no:08d}",
        "created_date": "3/4/2022 9:30",
        "method_received": "Mobile App",
        "status": "Open",
        "location": "5 Elm St",
        "x_value": "1000.5",
        "y_value": "2000.5",
        "latitude": "40.5",
        "longitude": "-131.5",
        "point_wkt": "POINT (-131.5 40.5)",
        "zip_code": "00401",
        "council_district": "3",
        "police_precinct": "NORTH",
        "community_area": None,
        "violation_located_at": "Sidewalk",
        "dumping_description": "Garbage",
        **changes,
    }


def make_report(row_no: int, **changes: str | None) -> dict:
    return {"row_no": row_no, **source_fields(row_no, **changes)}


def reports(*changes: dict) -> list[dict]:
    """Build one report per dict of overrides, numbered from 1."""
    return [
        make_report(row_no, **overrides)
        for row_no, overrides in enumerate(changes, start=1)
    ]


def update(
    update_id: int, updated_day: float, published_day: float | None = None, **changes
) -> dict:
    """Build a change event with update and publish times given as day offsets from 2026-01-01."""
    start = datetime(2026, 1, 1)
    return {
        "update_id": update_id,
        "updated_at": start + timedelta(days=updated_day),
        "published_at": start
        + timedelta(days=updated_day if published_day is None else published_day),
        **source_fields(update_id, **changes),
    }


def at(north: int = 0, east: int = 0, hours: float = 0, **changes: str | None) -> dict:
    """Return overrides that set a report's coordinates and creation time.

    ``north`` and ``east`` are offsets from a fixed point in units of 0.0001 degrees, and ``hours``
    is the offset from 2022-01-01.
    """
    return {
        "latitude": f"{40.5 + north / 10_000:.4f}",
        "longitude": f"{-131.5 + east / 10_000:.4f}",
        "created_date": str(
            datetime(2022, 1, 1) + timedelta(seconds=round(hours * 3600))
        ),
        **changes,
    }


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    return [(west, south), (east, south), (east, north), (west, north)]


def polygon(
    boundary_id: int, zone_id: str, *rings: list[tuple], layer: str = "zip"
) -> dict:
    closed_rings = [
        [{"lon": x, "lat": y} for x, y in [*ring, ring[0]]] for ring in rings
    ]
    return {
        "boundary_id": boundary_id,
        "layer": layer,
        "zone_id": zone_id,
        "rings": closed_rings,
    }


def csv_text(
    records: list[dict], fields: tuple[str, ...] = SOURCE_FIELDS, **dialect
) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(SOURCE_HEADERS.get(field, field) for field in fields)
    writer.writerows([record.get(field) for field in fields] for record in records)
    return buffer.getvalue()


def arrow_table(name: str, rows: list) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(name, rows), StructType.fromDDL(TABLE_SCHEMAS[name])
    )


def raw(spark: SparkSession, *changes: dict) -> DataFrame:
    return make_df(spark, "dumping_reports", reports(*changes))


def class_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        c.table: make_df(spark, c.table, CLASS_ROWS[c.table]) for c in CLASSIFICATIONS
    }


def facts(
    spark: SparkSession, changes: list[dict], *classifications: Classification
) -> DataFrame:
    df = build_report_facts(clean_reports(raw(spark, *changes)))
    for lookup in classifications:
        df = lookup.attach(df, make_df(spark, lookup.table, CLASS_ROWS[lookup.table]))
    return df


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables; omitted tables default to their ``CLASS_ROWS`` entry or to empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, CLASS_ROWS.get(name, []))
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def random_messy_overrides(rng: random.Random) -> dict:
    """Generate random, often malformed report overrides, a third of them at one hotspot."""
    offset = (
        (0, 0) if rng.random() < 1 / 3 else (rng.randint(-30, 30), rng.randint(-9, 9))
    )
    year = rng.choice([2019, 2022, 2022, 2022, 2023, 2025, 2025, 2026, 2031])
    date_str = f"{rng.choice([1, 2, 7, 8, 12])}/{rng.randint(1, 31)}/{year}"
    overrides = {
        **at(*offset),
        "created_date": f"{date_str} {rng.choice([0, 4, 5, 23])}:{rng.choice(['00', '59'])}",
        "request_id": f"22-{rng.randint(1, 300):08d}",
        "location": rng.choice(
            ["5 Elm St", "5 ELM ST.", "Große Str", "###", 'a "b", c\\']
        ),
        "zip_code": rng.choice(
            ["00401", "00401", "00402-1234", "ZZ 00403", "402", None]
        ),
        "council_district": rng.choice(["1", "2.0", "3.5", "-4", "1d", "99", None]),
        "police_precinct": rng.choice(
            ["NORTH", "WEST", "north", "Unknown", "😀", "Ａ"]
        ),
        "status": rng.choice(
            [*(row[0] for row in CLASS_ROWS["status_classes"]), "closed"]
        ),
        "method_received": rng.choice(["Mobile App", "Call Center", "Pigeon"]),
        "violation_located_at": rng.choice(
            ["Sidewalk", "sidewalk", "Front Yard", "A|B", "A"]
        ),
        "dumping_description": rng.choice(
            ["Garbage", "Furniture", "Needles", "B|C", "C"]
        ),
    }
    if rng.random() < 0.15:
        overrides["latitude"], overrides["longitude"] = rng.choice(
            [
                ("0", "0E-8"),
                ("0", "5"),
                (None, "0"),
                ("40,5", "-131.5"),
                ("-.00001", "1e-4"),
            ]
        )
    for field in rng.sample(SOURCE_FIELDS, 2):
        padded = f"\u3000{overrides.get(field) or 'x'}\xa0\t"
        overrides[field] = rng.choice(
            [None, "", "N/A", " nan ", " NULL ", "junk", padded, padded]
        )
    return overrides


def write_messy_tables(data_dir: Path) -> str:
    """Write input tables that cover the data quality edge cases in a few hundred rows."""
    rng = random.Random(7)
    overrides = [random_messy_overrides(rng) for _ in range(700)]
    row_numbers = rng.sample(range(-1_000, 10**12), 730)
    updates = [
        update(n, rng.randint(0, 5), rng.randint(5, 20), **random_messy_overrides(rng))
        for n in range(240)
    ]
    for hot_key_update in updates[::3]:
        hot_key_update["request_id"] = "26-00000001"

    # These records must pass validation, so their IDs, locations and categories stay valid.
    valid_fields = {
        "location": 'a "b", c\\',
        "violation_located_at": "#1",
        "dumping_description": "N/A",
    }
    records = [
        source_fields(
            n, **{**random_messy_overrides(rng), **valid_fields, "request_id": f"0{n}"}
        )
        for n in range(90)
    ]
    files = {
        "plain.csv": "\ufeff"
        + csv_text(records[:30])
        + 'short,,,,x\n"open\n'
        + "," * 16,
        "a b+c%20=é.csv": "\n\n"
        + csv_text(
            records[30:60], ("Extra", *SOURCE_FIELDS[::-1]), quoting=csv.QUOTE_ALL
        ),
        "refused.csv": csv_text(records[60:], SOURCE_FIELDS[2:]),
        "header_only.csv": csv_text([]),
        "long_header.csv": csv_text(records[60:63]).replace(
            "the Dumping", "the Illegal Dumping"
        ),
        "2021": "\n\n",
    }
    lines = [(name, line) for name, text in files.items() for line in text.split("\n")]

    south = box(-131.501, 40.497, -131.499, 40.50055)
    north = box(-131.501, 40.49995, -131, 40.50205)
    hole = box(-131.50055, 40.49805, -131.49955, 40.49905)
    boundaries = [
        polygon(1, "00402", south, hole),
        polygon(2, "00401", north[::-1]),
        polygon(3, "00401", north),
        polygon(4, "2", south, layer="district"),
        polygon(5, "10", north, layer="district"),
        polygon(6, "0x", south, layer="district"),
        polygon(7, "WEST", south, hole, layer="precinct"),
        polygon(8, "Port Quillan", north, layer="city"),
    ]
    return write_tables(
        data_dir,
        dumping_reports=[
            make_report(n, **fields)
            for n, fields in zip(row_numbers, overrides + overrides[:30])
        ],
        report_updates=updates + updates[:20],
        export_lines=[(3 * n, name, line) for n, (name, line) in enumerate(lines)][
            ::-1
        ],
        boundaries=boundaries,
    )
