"""The seven raw feeds: declared schemas and readers.

A feed is delivered as one row per line of its source file.  Every feed
carries ``file_line``, the row's position in that file; two rows with the same
``file_line`` are the same line delivered twice.  Readers bind columns by name
and cast them to the declared types, so a feed with extra or reordered
columns still loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


#: Declared column types of each feed, in source order.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "debts": _schema(("numCDA", L), ("anoInscricao", I), ("idNaturezaDivida", L),
                     ("codSituacaoCDA", L), ("ValSaldo", D), ("datCadastramento", S),
                     ("DatSituacao", S), ("codFaseCobranca", I), ("file_line", L)),
    "recovery_scores": _schema(("numCDA", L), ("probRecuperacao", D), ("file_line", L)),
    "debtor_links": _schema(("numCDA", L), ("idPessoa", L), ("file_line", L)),
    "people": _schema(("idpessoa", L), ("descNome", S), ("numcpf", L), ("file_line", L)),
    "companies": _schema(("idpessoa", L), ("descNome", S), ("numCNPJ", L), ("file_line", L)),
    "debt_types": _schema(("idNaturezadivida", L), ("nomnaturezadivida", S),
                          ("descnaturezadivida", S), ("file_line", L)),
    "debt_statuses": _schema(("codSituacaoCDA", L), ("nomSituacaoCDA", S),
                             ("codSituacaoFiscal", I), ("codFaseCobranca", I),
                             ("codExigibilidade", I), ("tipoSituacao", S), ("file_line", L)),
}

FEED_NAMES = tuple(FEED_SCHEMAS)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a feed's declared columns by name and cast them to their types."""
    schema = FEED_SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Feeds:
    """The seven feeds of one delivery, as DataFrames with declared types."""

    debts: DataFrame
    recovery_scores: DataFrame
    debtor_links: DataFrame
    people: DataFrame
    companies: DataFrame
    debt_types: DataFrame
    debt_statuses: DataFrame

    def replace(self, **frames: DataFrame) -> "Feeds":
        values = {name: getattr(self, name) for name in FEED_NAMES}
        values.update(frames)
        return Feeds(**values)


def read_feed(spark: SparkSession, feeds_dir: str, name: str) -> DataFrame:
    """Read one feed stored as Parquet at ``{feeds_dir}/{name}.parquet``.

    Columns are bound by name.  A column that the files lack is an error, not
    a column of nulls.
    """
    path = f"{feeds_dir.rstrip('/')}/{name}.parquet"
    found = spark.read.parquet(path)
    missing = {c.lower() for c in FEED_SCHEMAS[name].names} - {c.lower() for c in found.columns}
    if missing:
        raise ValueError(f"feed {name} at {path} has no column {', '.join(sorted(missing))}")
    return conform(found, name)


def read_feeds(spark: SparkSession, feeds_dir: str) -> Feeds:
    """Read all seven feeds.

    Every path is resolved before any work is planned, so a missing feed
    fails the job up front (Spark raises ``PATH_NOT_FOUND``).
    """
    return Feeds(**{name: read_feed(spark, feeds_dir, name) for name in FEED_NAMES})
