"""What every job returns: its main table plus named side reports."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame


@dataclass
class JobResult:
    """``table`` is the job's main output; ``reports`` holds side outputs
    (metrics, rejected rows, chosen settings, saved-model folders), each a
    DataFrame or a plain value."""

    table: DataFrame
    reports: dict[str, Any] = field(default_factory=dict)
