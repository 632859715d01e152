"""Clean new survey responses as they arrive, by constants fitted once on past ones.

Fill values and scalers are fitted on the history and stored; the stream only
applies them, so a row's result depends neither on the other new rows nor on how
the stream is cut into batches.  The file sink commits each batch once: after a stop
and restart on the same checkpoint no row is lost or written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkprep.functions.columns import as_double, col
from sparkprep.operators.impute import apply_impute, fit_impute
from sparkprep.operators.scale import Scaler, fit_scalers, scaler_expr

CONSTANTS_SCHEMA = "column_name string, fill double, method string, params map<string,double>"


def _away_from_zero(s: Scaler) -> Scaler:
    """A scaler whose divisor is 0 divides by 1 instead."""
    p = dict(s.params)
    if s.method == "zscore" and not p["sd"]:
        p["sd"] = 1.0
    if s.method == "minmax" and p["min"] is not None and p["max"] == p["min"]:
        p["max"] = p["min"] + 1.0
    return Scaler(s.column_name, s.method, p)


def fit_constants(history: DataFrame, names: Sequence[str], path: str) -> DataFrame:
    """The fill value and scaler of each column, stored at ``path``.

    Constants that ``path`` already holds stay in force, so a restarted stream
    goes on as it began.  A column without history has no constants.
    """
    history = history.select(*[as_double(history, n).alias(n) for n in names])
    fills = [c for c in fit_impute(history, names) if c.fill_number is not None]
    filled = apply_impute(history, fills)
    scalers = [_away_from_zero(s) for s in fit_scalers(filled, [c.column_name for c in fills])]
    rows = [(c.column_name, float(c.fill_number), s.method, {k: float(v) for k, v in s.params.items()})
            for c, s in zip(fills, scalers, strict=True)]
    history.sparkSession.createDataFrame(rows, CONSTANTS_SCHEMA).coalesce(1).write.mode("ignore").parquet(path)
    return history.sparkSession.read.schema(CONSTANTS_SCHEMA).parquet(path)


def cleaned(df: DataFrame, constants: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` and the filled and scaled ``names``; null where a logarithm or power is
    undefined and in columns without constants."""
    known = {r.column_name: r for r in constants.collect()}  # one row per column

    def value(n: str) -> Column:
        if n not in known:
            return F.lit(None).cast("double")
        r = known[n]
        return scaler_expr(F.coalesce(as_double(df, n), F.lit(r.fill)), Scaler(n, r.method, r.params))

    return df.select(*[col(k) for k in keep], *[value(n).alias(n) for n in names])


def clean_stream(stream: DataFrame, constants: DataFrame, names: Sequence[str], keep: Sequence[str],
                 output: str, checkpoint: str, available_now: bool = True):
    """Append the cleaned rows of ``stream`` to the Parquet table ``output``."""
    writer = (cleaned(stream, constants, names, keep).writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
