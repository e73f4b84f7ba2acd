"""What the corpus operators share: how text splits into words, let-bindings, stored intermediates."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stratus.session import scratch_path

#: A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: What separates words.
BLANK = r"[\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def text_of(column: str = "text") -> Column:
    """The column's text; null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, BLANK), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body (or a lambda in it) uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct ``row``, to carry them past columns of the same names."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: computed once, safe from lost executors."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, rows: Callable[..., dict], schema: str, rows_at_once: int = 0) -> DataFrame:
    """Apply ``rows`` to the columns of each Arrow batch, given as lists by name; it returns output columns.

    ``rows_at_once`` cuts batches into smaller ones, for rows that are large or grow.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows_at_once or max(batch.num_rows, 1)):
                part = batch.slice(start, rows_at_once or None)
                columns = dict(zip(part.schema.names, (c.to_pylist() for c in part.columns)))
                yield pa.RecordBatch.from_pydict(rows(**columns), schema=target)

    return df.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most_rows: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of up to ``most_rows`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    return docs.select("doc_id", text_of().alias("text")).join(F.broadcast(chosen), "doc_id")  # bounded by most_rows
