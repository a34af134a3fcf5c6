"""How far each filing's wording departs from its company's earlier filings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Similarities that differ by less count as equal.
TOLERANCE = 1e-9


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Novelty of one ticker's documents, from a row per document and term."""
    docs = rows.drop_duplicates("accession").sort_values(["pos", "accession"])
    matrix = np.zeros((len(docs), rows["term"].nunique()))
    matrix[pd.Index(docs["accession"]).get_indexer(rows["accession"]), pd.factorize(rows["term"])[0]] = rows["weight"]
    similar = matrix @ matrix.T
    novelty, closest = [], []
    for i, pos in enumerate(docs["pos"]):
        first = int(np.searchsorted(docs["pos"], pos, "right"))
        earlier = similar[i, first:]
        best = earlier.max() if len(earlier) else None
        if best:
            closest.append(docs["accession"].iloc[first + int(np.argmax(earlier >= best - TOLERANCE))])
            novelty.append(1 - best if 1 - best >= TOLERANCE else 0.0)
        else:
            closest.append(None)
            novelty.append(None if best is None else 1.0)
    return docs[["ticker", "accession", "date"]].assign(
        novelty=pd.Series(novelty, docs.index, "float64"), closest_accession=pd.Series(closest, docs.index, "object"))


def filing_novelty(weights: DataFrame, filings: DataFrame) -> DataFrame:
    """(ticker, accession, date, novelty, closest_accession) per document of ``weights``.

    ``weights`` (ticker, accession, term, weight) has unit length per document, and
    ``filings`` (ticker, accession, date, pos) numbers each ticker's filings, the newest
    first.  Novelty is 1 less the greatest similarity to an earlier document of the ticker: 0
    for a text that repeats one, 1 if no term is shared, null for the first.  Of equally
    similar documents the latest is the closest.

    A ticker's documents are compared in one task, so ``filings`` should be capped.
    """
    dated = filings.groupBy("ticker", "accession").agg(
        F.min("pos").alias("pos"), F.min_by("date", "pos").alias("date"))
    rows = weights.join(dated, ["ticker", "accession"])
    return rows.groupBy("ticker").applyInPandas(
        _compare, "ticker string, accession string, date date, novelty double, closest_accession string")
