"""Column mapping, audit stamps, additive schema evolution and typed landing of text batches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F, types as T

from tablewatch.functions.dates import parse_ymd


def map_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames columns by ``mapping``; unmapped columns pass through in place and mapping
    entries naming absent columns are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def rename_select(df: DataFrame, mapping: Sequence[tuple[str, str]]) -> DataFrame:
    """Projects exactly the listed columns, in order, under new names."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping])


def audit_columns(df: DataFrame, loaded_at, source: str, loaded_at_col: str = "_loaded_at",
                  source_col: str = "_source") -> DataFrame:
    """Stamps every row with one load time and one source label (literals, so the whole
    batch carries the same values)."""
    ts = loaded_at if isinstance(loaded_at, Column) else F.lit(loaded_at).cast("timestamp_ntz")
    return df.withColumns({loaded_at_col: ts, source_col: F.lit(source).cast("string")})


@dataclass(frozen=True)
class RequiredColumn:
    name: str
    data_type: str
    default: object = None


def evolve_schema(df: DataFrame, required: Sequence[RequiredColumn]) -> DataFrame:
    """Adds each required column that is missing (compared without case) as a typed literal
    default; present columns and their values are left alone, so applying it twice is the
    same as once."""
    have = {c.lower() for c in df.columns}
    add = {}
    for col in required:
        if col.name.lower() in have:
            continue
        add[col.name] = F.lit(col.default).cast(col.data_type)
    return df.withColumns(add) if add else df


def as_text(c: Column, data_type: T.DataType) -> Column:
    """Renders a value as text the way a text landing table would hold it: decimals in plain
    notation with their scale, dates as YYYY-MM-DD."""
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return c.cast("decimal(38,10)").cast("string")
    return c.cast("string")


def from_text(text: Column, data_type: T.DataType) -> Column:
    """Casts landed text to a target type, NULL when the cast fails. Dates must be valid
    YYYY-MM-DD calendar dates after trimming; empty text is NULL."""
    if isinstance(data_type, T.DateType):
        return parse_ymd(text)
    if isinstance(data_type, T.StringType):
        return text
    return F.when(F.trim(text) != "", text.try_cast(data_type))


def conform_types(df: DataFrame, target: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Lands every column as text, then casts each to the target field of the same name.

    Returns ``(typed_rows, rejects)``. A row with any failing cast is left out of the typed
    rows; rejects hold one row per failed value with the column name and its text. A
    column that already has its target type is passed through as it is: rendering it as
    text and casting it back is the identity, and cannot fail. The typed rows and the
    rejects come from one projected plan, so callers that write both should persist the
    input batch first."""
    types = {f.name: f.dataType for f in target.fields}
    source_types = {f.name: f.dataType for f in df.schema.fields}
    names = [n for n in df.columns if n in types]
    changing = [n for n in names if source_types[n] != types[n]]
    texts = {n: as_text(F.col(n), source_types[n]) for n in changing}
    casted = df.select(
        *[F.col(n) for n in names if n not in texts],
        *[texts[n].alias(f"__text_{n}") for n in changing],
    ).select(
        *[F.col(c) for c in [n for n in names if n not in texts]],
        *[F.col(f"__text_{n}") for n in changing],
        *[from_text(F.col(f"__text_{n}"), types[n]).alias(n) for n in changing],
    )
    failed = [
        F.when(F.col(f"__text_{n}").isNotNull() & (F.trim(F.col(f"__text_{n}")) != "") & F.col(n).isNull(),
               F.struct(F.lit(n).alias("column_name"), F.col(f"__text_{n}").alias("text")))
        for n in changing
        if not isinstance(types[n], T.StringType)
    ]
    no_failures = F.array().cast("array<struct<column_name:string,text:string>>")
    flagged = casted.withColumn("__failures", F.filter(F.array(*failed), lambda x: x.isNotNull()) if failed else no_failures)
    good = flagged.where(F.size("__failures") == 0).select(*[F.col(n).cast(types[n]) for n in names])
    rejects = (flagged.where(F.size("__failures") > 0)
               .select(*[(F.col(f"__text_{n}") if n in texts else as_text(F.col(n), source_types[n])).alias(n)
                         for n in names], F.inline("__failures")))
    return good, rejects
