"""Deterministic identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_text(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def md5_id(*parts, null_as=None) -> Column:
    """Lower-case hex MD5 of the parts joined by '|'.

    With ``null_as=None`` NULL parts are skipped (``concat_ws`` semantics);
    otherwise they are replaced by ``null_as``. Timestamps must be passed
    through :func:`ts_text` first so the text does not depend on the session.
    """
    texts = [_as_text(p) for p in parts]
    if null_as is not None:
        texts = [F.coalesce(t, F.lit(null_as)) for t in texts]
    return F.md5(F.concat_ws("|", *texts))


def surrogate_key(*parts) -> Column:
    """60-bit non-negative BIGINT key: the first 15 hex digits of the MD5 of
    the parts. Stable across runs, so a rebuilt dimension keeps its keys."""
    return F.conv(F.substring(md5_id(*parts, null_as=""), 1, 15), 16, 10).cast("bigint")

