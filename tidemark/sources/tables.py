"""Reading the subscriber tables and the column-domain catalogue.

Raw history and batches are read with the declared subscriber schema, so a
file with drifting types fails at read time instead of silently changing
what the drift check watches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.schema_ops import MissingColumnsError
from tidemark.schema import PRESET_CODEBOOKS, SUBSCRIBER_SCHEMA

HISTORY = "subscriber_history"
BATCH = "subscriber_batch"
DOMAINS = "column_domains"
MODEL_RUNS = "model_runs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table of the data folder, as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_subscribers(spark: SparkSession, path: str) -> DataFrame:
    """Raw subscriber rows (history or batch) with the declared schema.

    A file without one of the declared columns fails here; read with the schema
    alone, it would come back as a column of NULLs.
    """
    stored = spark.read.parquet(path).columns
    missing = [c for c in SUBSCRIBER_SCHEMA.names if c not in stored]
    if missing:
        raise MissingColumnsError(f"{path} has no column {', '.join(missing)}")
    return spark.read.schema(SUBSCRIBER_SCHEMA).parquet(path)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscribers(spark, table_path(data_dir, HISTORY))


def batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_subscribers(spark, table_path(data_dir, BATCH))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MODEL_RUNS)


@dataclass
class Domains:
    """Codebooks, allowed choices, generation ranges and dependency rules."""

    codebooks: dict[str, tuple[list[str], int]]
    choices: dict[str, list[str]] = field(default_factory=dict)
    ranges: dict[str, tuple[float, float]] = field(default_factory=dict)
    kinds: dict[str, str] = field(default_factory=dict)
    positions: dict[str, int] = field(default_factory=dict)
    rules: list[tuple[str, str, str, str]] = field(default_factory=list)

    @classmethod
    def preset(cls) -> "Domains":
        return cls(codebooks=dict(PRESET_CODEBOOKS))

    @property
    def ordered_columns(self) -> list[str]:
        return [c for c, _ in sorted(self.positions.items(), key=lambda kv: kv[1])]


def load_domains(domains_df: DataFrame) -> Domains:
    """Collect the column-domain catalogue (one row per export column)."""
    rows = domains_df.collect()
    dom = Domains(codebooks={})
    for r in rows:
        name = r["column_name"]
        dom.kinds[name] = r["kind"]
        dom.positions[name] = int(r["position"])
        if r["codes"] is not None and r["default_code"] is not None:
            dom.codebooks[name] = (list(r["codes"]), int(r["default_code"]))
        if r["choices"] is not None:
            dom.choices[name] = list(r["choices"])
        if r["lo"] is not None and r["hi"] is not None:
            dom.ranges[name] = (float(r["lo"]), float(r["hi"]))
        if r["parent_column"] is not None:
            dom.rules.append((name, r["parent_column"], r["parent_value"], r["sentinel"]))
    dom.codebooks = {c: dom.codebooks[c] for c in sorted(dom.codebooks, key=dom.positions.get)}
    return dom


def domains(spark: SparkSession, data_dir: str) -> Domains:
    return load_domains(read_table(spark, data_dir, DOMAINS))


def domains_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOMAINS).orderBy(F.col("position"))
