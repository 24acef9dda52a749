"""Cross-series correlations: peers within a region and indicators within a
regional panel."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.panel import INDICATORS
from panelcast.plans.session import broadcast_if_small, fit_per_key

# Symbols per block of the pairwise correlation job. A task correlates two
# blocks, so it holds about 2 * PEER_BLOCK series of one calendar.
PEER_BLOCK = 256
# Fewer common months than this and a pair is not reported.
PEER_MIN_MONTHS = 12

PEER_SCHEMA = T.StructType([
    T.StructField("region_code", T.StringType()),
    T.StructField("symbol_a", T.StringType()),
    T.StructField("symbol_b", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("corr", T.DoubleType()),
])


def pairwise_complete_corr(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of every column pair over the rows where both are
    present (NaN marks a gap). Returns (n, corr) matrices; corr is NaN where
    a side has zero variance over the common rows."""
    mask = ~np.isnan(values)
    # Centre each column first so the sums below do not cancel.
    centre = np.where(mask.any(axis=0), np.nanmean(np.where(mask, values, np.nan), axis=0), 0.0)
    x = np.where(mask, values - centre, 0.0)
    m = mask.astype(np.float64)
    n = m.T @ m
    sa = x.T @ m            # sa[a, b] = sum of a over rows where b is present
    saa = (x * x).T @ m
    sab = x.T @ x
    sb, sbb = sa.T, saa.T
    with np.errstate(invalid="ignore", divide="ignore"):
        va = n * saa - sa * sa
        vb = n * sbb - sb * sb
        tol = 1e-12 * np.maximum(n * saa, 1e-300)
        tolb = 1e-12 * np.maximum(n * sbb, 1e-300)
        ok = (va > tol) & (vb > tolb)
        corr = np.where(ok, (n * sab - sa * sb) / np.sqrt(np.where(ok, va * vb, 1.0)), np.nan)
    return n, np.clip(corr, -1.0, 1.0)


def _peer_block(pdf: pd.DataFrame) -> pd.DataFrame:
    if pdf.empty:
        return None
    region = pdf["region_code"].iloc[0]
    lo, hi = int(pdf["__lo"].iloc[0]), int(pdf["__hi"].iloc[0])
    wide = pdf.pivot_table(index="month", columns="symbol", values="ret", aggfunc="first")
    symbols = np.asarray(wide.columns, dtype=object)
    block_of = pdf.drop_duplicates("symbol").set_index("symbol")["__block"].reindex(symbols).to_numpy()
    n, corr = pairwise_complete_corr(wide.to_numpy(dtype=np.float64))
    ia, ib = np.triu_indices(len(symbols), k=1)
    # Keep each pair exactly once: the one whose blocks are (lo, hi).
    ba, bb = block_of[ia], block_of[ib]
    keep = (np.minimum(ba, bb) == lo) & (np.maximum(ba, bb) == hi) & (n[ia, ib] >= PEER_MIN_MONTHS)
    ia, ib = ia[keep], ib[keep]
    sa, sb = symbols[ia], symbols[ib]
    first_is_a = sa < sb
    out = pd.DataFrame({
        "region_code": region,
        "symbol_a": np.where(first_is_a, sa, sb),
        "symbol_b": np.where(first_is_a, sb, sa),
        "n": n[ia, ib].astype(np.int64),
        "corr": corr[ia, ib],
    })
    out["corr"] = out["corr"].astype("float64")
    return out


def peer_return_correlation(returns: DataFrame, entities: DataFrame,
                            block: int = PEER_BLOCK) -> DataFrame:
    """Correlation of monthly returns for every pair of listed symbols in the
    same region, over months where both have a return; pairs with fewer than
    12 common months are left out.

    The symbols of a region are dealt by hash into blocks of about ``block``; each task receives two
    blocks' returns and correlates them with matrix products. Rows are
    replicated once per block of their region, never once per partner, so
    no job stage materialises symbol pairs as rows.
    """
    ents = entities.select("symbol", "region_code")
    sizes = ents.groupBy("region_code").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("__nb"))
    blocks = (ents.join(sizes, "region_code")
              .withColumn("__block", F.pmod(F.xxhash64("symbol"), F.col("__nb")).cast("int")))
    rows = (returns.filter(F.col("ret").isNotNull()).select("symbol", "month", "ret")
            .join(broadcast_if_small(blocks), "symbol"))
    partner = F.explode(F.sequence(F.lit(0), F.col("__nb") - 1)).alias("__j")
    paired = (rows.select("*", partner)
              .withColumn("__lo", F.least("__block", "__j"))
              .withColumn("__hi", F.greatest("__block", "__j"))
              .drop("__j", "__nb"))
    block_keys = ["region_code", "__lo", "__hi"]
    return fit_per_key(paired, block_keys, _peer_block, PEER_SCHEMA)


def regional_indicator_correlation(panel: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per region, each unordered indicator pair (names ascending): months
    where both are present and their Pearson correlation (NULL when fewer
    than two such months or a side is constant)."""
    columns = sorted(columns or INDICATORS)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    aggs = []
    for a, b in pairs:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
        aggs += [F.count(F.when(both, F.lit(1))).alias(f"n__{a}__{b}"),
                 F.covar_pop(xa, xb).alias(f"c__{a}__{b}"),
                 F.var_pop(xa).alias(f"va__{a}__{b}"),
                 F.var_pop(xb).alias(f"vb__{a}__{b}")]
    stats = panel.groupBy("region_code").agg(*aggs)
    entries = []
    for a, b in pairs:
        n, c = F.col(f"n__{a}__{b}"), F.col(f"c__{a}__{b}")
        va, vb = F.col(f"va__{a}__{b}"), F.col(f"vb__{a}__{b}")
        corr = F.when((n >= 2) & (va > 0) & (vb > 0),
                      F.least(F.greatest(c / F.sqrt(va * vb), F.lit(-1.0)), F.lit(1.0)))
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                n.alias("n"), corr.alias("corr")))
    return (stats.select("region_code", F.explode(F.array(*entries)).alias("e"))
            .select("region_code", "e.col_a", "e.col_b", "e.n", "e.corr"))
