"""Token counts of the sections of a document from one encoding of the whole.

Encoding sections one by one would split tokens that reach over their borders.
Here every document is encoded once, tokens carry their place in the text, and
each is counted in the section that holds its first character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from framelearn.llm.encoding import add_column, encoder

SECTIONS = "array<struct<start:int,end:int>>"


def line_sections(docs: DataFrame, text: str = "text", sections: str = "sections") -> DataFrame:
    """``docs`` with the places of each line, its line break included. A null or
    empty text has none."""
    def work(batch: pa.RecordBatch) -> pa.Array:
        found = []
        for body in batch.column(text).to_pylist():
            ends = np.cumsum([len(line) + 1 for line in (body or "").split("\n")])
            ends[-1] -= 1
            found.append([{"start": s, "end": e} for s, e in zip([0, *ends[:-1].tolist()], ends.tolist()) if e > s])
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return add_column(docs, sections, SECTIONS, work)


def attribute(docs: DataFrame, config: str, text: str = "text", sections: str = "sections",
              counts: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens in each of its ``sections``, in their order.

    A section is ``start, end`` in characters, the end exclusive. A token that
    crosses a border counts where it begins. Sections may leave gaps, whose
    tokens count nowhere, and may overlap, in which case each counts its own.
    Null texts have no tokens and null sections no counts.
    """
    def work(batch: pa.RecordBatch) -> pa.Array:
        first, _, starts = encoder(config).tokens(batch.column(text))
        found = []
        for i, parts in enumerate(batch.column(sections).to_pylist()):
            own = starts[first[i]:first[i + 1]]
            borders = np.array([(p["start"], p["end"]) for p in parts or []], dtype=np.int64).reshape(-1, 2)
            found.append(None if parts is None else (
                np.searchsorted(own, borders[:, 1]) - np.searchsorted(own, borders[:, 0])).clip(0).tolist())
        return pa.array(found, pa.list_(pa.int64()))

    return add_column(docs, counts, "array<bigint>", work)
