"""Helpers for reading and writing input tables without running Spark jobs."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.sources.tables import SCHEMAS


def write_rows(folder: Path, name: str, rows: list[dict]) -> None:
    """Append a Parquet part file to a table, filling missing columns with null.

    Each file gets a later modification time, so streaming sources read them in write order.
    """
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_index:03d}.parquet"
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), part_path)
    os.utime(part_path, (1_700_000_000 + part_index,) * 2)


def read_rows(folder: str | Path, name: str) -> list[dict]:
    return pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()


def copy_tables(source: str, folder: Path, **overrides: list[dict]) -> str:
    """Copy all tables to the folder, replacing the rows of those named in ``overrides``."""
    for name in SCHEMAS:
        write_rows(
            folder,
            name,
            overrides[name] if name in overrides else read_rows(source, name),
        )
    return str(folder)


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def read_text_files(folder: str) -> dict[Path, list[str]]:
    """Return the lines of each Spark part file under the folder, keyed by path."""
    return {
        path: path.read_bytes().decode().split("\n")[:-1]
        for path in Path(folder).rglob("part-*")
    }


def entries(weights: dict[int, float]) -> list[dict]:
    return [
        {"feature": feature, "weight": weights[feature]} for feature in sorted(weights)
    ]
