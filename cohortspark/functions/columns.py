"""Built-in column expressions shared by the jobs.

All of these stay inside whole-stage codegen: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 instant with a 'Z' or +hh:mm / -hh:mm offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

TWO_POW_32 = 4294967296.0


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_instant(c: str | Column) -> Column:
    """UTC instant of an ISO-8601 string; NULL when empty, a word or an impossible date."""
    c = col_of(c)
    return F.when(c.rlike(ISO_INSTANT), c.try_cast("timestamp"))


def parse_decimal(c: str | Column) -> Column:
    """The finite number a decimal string spells, else NULL (words, 'NaN', '>1700', '1,234')."""
    c = col_of(c)
    v = c.try_cast("double")
    return F.when(c.rlike(DECIMAL_NUMBER) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def keyed_uniform(seed: int | str, *keys: str | Column) -> Column:
    """A repeatable uniform draw in [0, 1) from a seed and a key.

    The first 8 hex digits of md5('<seed>:<key1>:<key2>...') read as an
    unsigned integer over 2^32. Unlike ``rand(seed)`` the draw depends only on
    the key, so it does not change with partitioning or row order.
    """
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        parts.append(col_of(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(TWO_POW_32)


def split_label(u: Column, test_share: float = 0.2) -> Column:
    """'test' when the draw is at most ``test_share``, else 'train'."""
    return F.when(u <= F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def six_decimals(c: str | Column) -> Column:
    """A value rounded half up and printed with six decimals."""
    return F.format_string("%.6f", F.round(col_of(c), 6))


def sparse_text(label: str | Column, entries: str | Column) -> Column:
    """'label idx:value ...' from a label and an idx-sorted array of (idx, value) structs."""
    pairs = F.transform(
        col_of(entries),
        lambda e: F.concat(F.lit(" "), e["idx"].cast("string"), F.lit(":"), six_decimals(e["value"])),
    )
    return F.concat(col_of(label).cast("string"), F.array_join(pairs, ""))


def sorted_entries(idx: str | Column, value: str | Column) -> Column:
    """Aggregate: the group's (idx, value) pairs as an array sorted by idx."""
    return F.array_sort(F.collect_list(F.struct(col_of(idx).alias("idx"), col_of(value).alias("value"))))


def hard_auc(tp: Column, fn: Column, tn: Column, fp: Column) -> Column:
    """(recall + specificity) / 2 from hard predictions; NULL when one class is absent."""
    pos = tp + fn
    neg = tn + fp
    return F.when((pos > 0) & (neg > 0), (tp / pos + tn / neg) / 2)
