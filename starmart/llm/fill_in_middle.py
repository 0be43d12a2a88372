"""Turn documents into fill-in-the-middle examples.

A text is cut at two places into prefix, middle and suffix.  The pieces are then written in
another order, each behind its tag, so that a model learns to write the middle last, knowing
both sides.  Cuts fall between units: a run of ASCII letters, or any other single character.

All work on texts is done by Arrow's column functions, a slice of a batch at a time: texts
become lists of units, the lists are flattened, every unit gets the role of its place in the
text, and the units of each role are joined again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Percent of texts that are rearranged, and percent of those that begin with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20
# Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 4 << 20

# One unit, over UTF-8 bytes: letters, another ASCII character, or a character of several bytes.
_UNIT = rb"[A-Za-z]+|[\x00-\x40\x5B-\x60\x7B-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
# This byte never stands in UTF-8, so it can mark the end of a unit.
_END = b"\xff"
_RESULT = "struct<n: long, form: string, prefix_chars: long, middle_chars: long, output: string>"


def _pieces(units: pa.Array, first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
    """Prefix, middle and suffix of each list of units, cut before the units ``first`` and ``second``."""
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    starts = np.cumsum(units.value_lengths().to_numpy()) - units.value_lengths().to_numpy()
    ordinals = np.arange(len(flat)) - starts[parents]
    roles = (ordinals >= first[parents]).astype(np.int8) + (ordinals >= second[parents])
    pieces = []
    for role in range(3):
        own = roles == role
        ends = np.cumsum(np.bincount(parents[own], minlength=len(units)))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), flat.filter(pa.array(own)))
        pieces.append(pc.binary_join(lists, pa.scalar(b"", flat.type)).cast(pa.large_string()))
    return pieces


def _rearranged(texts: pa.Array, draws: np.ndarray) -> pa.StructArray:
    """The examples of some texts; ``draws`` has four random numbers per text."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), _UNIT, rb"\0" + _END)
    units = pc.split_pattern(marked, _END)
    # The last unit's end leaves an empty piece, which counts as suffix and adds nothing.
    n = units.value_lengths().to_numpy() - 1
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    prefix, middle, suffix = _pieces(units, cuts[:, 0], cuts[:, 1])

    tagged = pc.match_substring_regex(texts, "|".join((PREFIX, SUFFIX, MIDDLE))).to_numpy(zero_copy_only=False)
    plain = (n == 0) | tagged | (draws[:, 2] % 100 >= REARRANGED_PERCENT)
    suffix_first = draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT
    tags = [pa.scalar(t, pa.large_string()) for t in (PREFIX, SUFFIX, MIDDLE, "")]
    psm = pc.binary_join_element_wise(tags[0], prefix, tags[1], suffix, tags[2], middle, tags[3])
    spm = pc.binary_join_element_wise(tags[1], suffix, tags[0], prefix, tags[2], middle, tags[3])
    chosen = [pa.array(plain), pa.array(suffix_first)]
    cases = pc.make_struct(*chosen, field_names=["plain", "spm"])
    return pa.StructArray.from_arrays(
        [
            pa.array(n, pa.int64()),
            pc.case_when(cases, "plain", "spm", "psm").cast(pa.string()),
            *(pc.if_else(chosen[0], None, pc.utf8_length(piece)).cast(pa.int64()) for piece in (prefix, middle)),
            pc.case_when(cases, texts.cast(pa.large_string()), spm, psm).cast(pa.string()),
        ],
        ["n", "form", "prefix_chars", "middle_chars", "output"],
    )


def rearranged(text: Column, key: Column) -> Column:
    """The example made from ``text``, as a struct; ``key`` alone decides how it is cut.

    Fields: ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``.  Form ``psm`` is prefix, suffix, middle; ``spm`` begins with the suffix; ``plain``
    is the text as it is, with no piece lengths.  Empty texts, texts that hold a tag, and one in
    ten others stay plain.  A null text counts as empty, and a null key as an empty one.
    """
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)))

    def examples(texts: pa.Array, draws: pa.Array) -> pa.Array:
        numbers = draws.flatten().to_numpy().reshape(-1, 4)
        ends = np.cumsum(pc.binary_length(texts).to_numpy())
        parts, start = [], 0
        while start < len(texts):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
            parts.append(_rearranged(texts[start:stop], numbers[start:stop]))
            start = stop
        return pa.concat_arrays(parts) if parts else _rearranged(texts, numbers)

    # Left deterministic, Spark would work anew for every field that is read.
    return F.arrow_udf(examples, _RESULT).asNondeterministic()(F.coalesce(text, F.lit("")), draws)


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(first, middle, second))
        .otherwise(F.concat(second, middle, first))
    )


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One training example per row of ``docs``: its id and the fields of ``rearranged``.

    Every row counts on its own, so repeated rows give equal examples.  Other columns are not
    read.
    """
    return docs.select(F.col(id_col), rearranged(F.col(text_col), F.col(id_col)).alias("example")).select(id_col, "example.*")


def document_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's example and of the text restored from it, to verify a corpus."""
    examples = fill_in_middle(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
