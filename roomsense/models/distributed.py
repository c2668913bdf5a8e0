"""Data-parallel training of ``nn`` networks on Spark, and batch scoring.

Each round: the weights are broadcast, every partition runs local mini-batch
Adam over its rows (``mapInPandas``), returns its weights and row count, and
the driver averages them (model averaging; Zinkevich et al. 2010, McMahan et
al. 2017).  Rows are hash-sharded by key and sorted inside shards so runs
repeat.  The training table is persisted once; the driver holds only weights.
"""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.models import nn


def _pack(params: dict) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, **params)
    return buf.getvalue()


def _unpack(blob: bytes) -> dict:
    with np.load(io.BytesIO(blob)) as z:
        return {k: z[k] for k in z.files}


def _matrix(series: pd.Series) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, 0))
    first = series.iloc[0]
    if np.ndim(first) == 0:
        return series.to_numpy(dtype=float).reshape(-1, 1)
    return np.stack([np.asarray(v, dtype=float) for v in series.to_numpy()])


@dataclass
class TrainedNetwork:
    spec: list
    params: dict
    loss: str
    history: list = field(default_factory=list)


def fit_network(spark: SparkSession, df: DataFrame, x_col: str, y_col: str | None, spec: Sequence[tuple],
                loss: str = "mse", epochs: int = 20, lr: float = 0.001, batch: int = 64, seed: int = 42,
                shards: int | None = None, validation: DataFrame | None = None, patience: int | None = None,
                l2: float = 0.0, key_cols: Sequence[str] = (), local_epochs: int = 1) -> TrainedNetwork:
    """Fit a network on ``x_col`` (array of doubles) to ``y_col`` (or to ``x_col`` itself for an autoencoder).

    With ``validation`` and ``patience`` the best weights by validation loss are kept
    (early stopping).  ``history`` holds (round, loss, val_loss).  Each round runs
    ``local_epochs`` passes over every shard before the weights are averaged.
    """
    y_col = y_col or x_col
    shards = shards or max(1, spark.sparkContext.defaultParallelism)
    key = [F.col(c) for c in key_cols] if key_cols else [F.col(x_col).cast("string")]
    data = (df.select(F.col(x_col).alias("_x"), F.col(y_col).alias("_y"), F.xxhash64(*key).alias("_k"))
            .repartition(shards, "_k").sortWithinPartitions("_k").persist())
    first = data.select("_x").first()
    if first is None:
        raise ValueError("no training rows")
    n_in = len(first["_x"])
    params = nn.init_params(list(spec), n_in, seed)
    best, best_val, waited, history = params, None, 0, []
    out_schema = T.StructType([T.StructField("blob", T.BinaryType()), T.StructField("n", T.LongType()),
                               T.StructField("loss", T.DoubleType())])
    sc = spark.sparkContext
    spec_list = list(spec)
    for epoch in range(1, epochs + 1):
        bc = sc.broadcast(_pack(params))

        def run(batches, bc=bc, epoch=epoch):
            xs, ys = [], []
            for pdf in batches:
                if len(pdf):
                    xs.append(_matrix(pdf["_x"]))
                    ys.append(_matrix(pdf["_y"]))
            if not xs:
                return
            x, y = np.vstack(xs), np.vstack(ys)
            start = _unpack(bc.value)
            shard_seed = int(abs(hash((seed, epoch, len(x)))) % (2 ** 31))
            new, last = nn.local_epochs(spec_list, start, x, y, loss, lr, batch, local_epochs, shard_seed, l2)
            yield pd.DataFrame({"blob": [_pack(new)], "n": [len(x)], "loss": [last]})

        parts = data.mapInPandas(run, out_schema).collect()
        bc.unpersist()
        total = sum(r["n"] for r in parts)
        params = {k: sum(_unpack(r["blob"])[k] * r["n"] for r in parts) / total for k in params}
        train_loss = sum(r["loss"] * r["n"] for r in parts) / total
        val_loss = None
        if validation is not None:
            val_loss = evaluate_loss(spark, validation, x_col, y_col, spec_list, params, loss)
        history.append((epoch, train_loss, val_loss))
        if patience is not None and val_loss is not None:
            if best_val is None or val_loss < best_val:
                best, best_val, waited = {k: v.copy() for k, v in params.items()}, val_loss, 0
            else:
                waited += 1
                if waited >= patience:
                    break
        else:
            best = params
    data.unpersist()
    return TrainedNetwork(spec_list, best, loss, history)


def evaluate_loss(spark, df, x_col, y_col, spec, params, loss) -> float:
    scored = predict(spark, df.select(F.col(x_col).alias("_x"), F.col(y_col).alias("_y")), "_x", spec, params,
                     "_p", loss == "bce")
    if loss == "bce":
        p = F.least(F.greatest(F.col("_p")[0], F.lit(1e-7)), F.lit(1 - 1e-7))
        y = F.col("_y").cast("double") if not isinstance(df.schema[y_col].dataType, T.ArrayType) else F.col("_y")[0]
        val = scored.agg(F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p)))).first()[0]
    else:
        yv = F.col("_y") if isinstance(df.schema[y_col].dataType, T.ArrayType) else F.array(F.col("_y"))
        sq = F.aggregate(F.zip_with(F.col("_p"), yv, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, v: s + v)
        val = scored.agg(F.avg(sq / F.size("_p"))).first()[0]
    return float(val) if val is not None else float("nan")


def predict(spark: SparkSession, df: DataFrame, x_col: str, spec, params, out_col: str = "prediction",
            _unused: bool = False) -> DataFrame:
    """Append the network output (array<double>) for every row, Arrow batch by batch."""
    bc = spark.sparkContext.broadcast(_pack(params))
    spec_list = list(spec)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        p = _unpack(bc.value)
        for pdf in batches:
            if len(pdf) == 0:
                pdf[out_col] = pd.Series([], dtype=object)
                yield pdf
                continue
            x = _matrix(pdf[x_col])
            out = nn.forward(spec_list, p, x)
            pdf[out_col] = list(out)
            yield pdf

    return df.mapInPandas(run, schema)
