"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns find most of it. What they miss, such as a card number that stands right
behind another number, is looked for among candidates: generous generators propose
overlapping spans around every ``@`` and every run of digits, boosted trees judge each by
its format and context, and spans at or above a calibrated probability are added where they
overlap nothing found before.

The trees learn from all candidates of the corpus itself: a candidate counts as right if it
would pass its kind's checks standing alone. Those with equal features are counted first, so
that the fit works on the different ones, weighted by their number.
"""

from __future__ import annotations

import re
from bisect import bisect, bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from itertools import accumulate, islice
from math import isqrt

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_corpus, stored, text_or_empty

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
#: Share of the candidates that calibrates the trees fitted to the others.
CALIBRATION = 0.3
#: Steps of probability that the calibration tells apart.
STEPS = 1_000
#: Least share of right spans among those at or above the calibrated probability.
LEAST_PRECISION = 0.995
#: Candidates handed to Spark at a time.
BATCH_ROWS = 20_000
#: Digits that one candidate of several numbers may hold.
MOST_DIGITS = 19

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats, and no start inside a run of digits, keep long runs linear; the
# matches are those of the plain patterns.
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
LONG_NUMBER = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PLUS_NUMBER = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ANY_ADDRESS = re.compile(r"[^\s@<>\"',;:()]{1,64}@[^\s@<>\"',;:()]{1,255}")
NUMBERS = re.compile(r"[+(]{0,2}[0-9][0-9().-]*+(?:\x20[+(]{0,2}[0-9][0-9().-]*+)*+")
OTHER = re.compile("[^0-9]+")
#: What the checksum counts for every second digit.
DOUBLED = {str(d): sum(divmod(2 * d, 10)) for d in range(10)}
PART = re.compile(r"[^\x20]+")
FEATURES = ["sort", "length", "digits", "parts", "plus", "checksum", "octets", "dots", "bound_before",
            "bound_after", "digit_before", "digit_after", "letters_near"]


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    return (sum(map(int, digits[-1::-2])) + sum(map(DOUBLED.__getitem__, digits[-2::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return OTHER.sub("", text)


def _octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _valid(kind: int, text: str) -> bool:
    """The check on a match of a kind's pattern."""
    if kind == IP:
        return _octets(text)
    if kind == EMAIL:
        return True
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == CARD else 8 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the exact patterns, leftmost and not overlapping in a kind.

    A match that fails its check is dropped without looking inside it.
    """
    spans, end = [], 0
    for match in AT_DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            end = match.end()
            spans.append((EMAIL, start, end))
    for kind, pattern in ((IP, QUAD), (CARD, LONG_NUMBER), (PHONE, PLUS_NUMBER)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _valid(kind, m[0])]
    return spans


def _alone(kind: int, text: str) -> bool:
    """Whether a candidate would be found if it stood alone."""
    return (kind, 0, len(text)) in pattern_spans(text)


def candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Spans that may be personal data; they overlap."""
    for match in ANY_ADDRESS.finditer(text) if "@" in text else ():
        start, end = match.span()
        while end > start and text[end - 1] in ".-!?":
            end -= 1
        yield EMAIL, start, end
    for match in NUMBERS.finditer(text):
        if match.end() - match.start() < 7:
            continue
        parts = ((m.start(), m.end(), len(_digits(m[0])))
                 for m in PART.finditer(text, match.start(), match.end()))
        ahead = deque(islice(parts, MOST_DIGITS))  # each has a digit
        while ahead:
            start, count = ahead[0][0], 0
            for _, end, digits in ahead:
                if count and count + digits > MOST_DIGITS:
                    break
                count += digits
                while end > start and not text[end - 1].isdigit():
                    end -= 1
                if text.count(".", start, end) == 3:
                    yield IP, start, end
                if 13 <= count <= 19:
                    yield CARD, start, end
                if 7 <= count <= 15:
                    yield PHONE, start, end
            ahead.popleft()
            ahead.extend(islice(parts, 1))


def features(text: str, kind: int, start: int, end: int) -> list[float]:
    """Format and context of a candidate, in the order of ``FEATURES``."""
    span, before, after = text[start:end], text[max(start - 12, 0):start], text[end:end + 12]
    digits = _digits(span)
    return [float(x) for x in (
        kind, end - start, len(digits), span.count(" ") + 1, span[:1] == "+", luhn(digits or "1"),
        kind == IP and re.fullmatch(r"[0-9.]+", span) is not None and _octets(span.replace("..", ".999999.")),
        span.count("."), not before[-1:].isalnum(), not after[:1].isalnum(),
        any(map(str.isdigit, before)), any(map(str.isdigit, after)), sum(map(str.isalpha, before + after)))]


SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
CANDIDATE = pa.struct([*SPAN, ("found", pa.bool_()), ("n", pa.int64()), ("label", pa.float64()),
                       *((f, pa.float64()) for f in FEATURES)])
SPAN_DDL = "kind int, start long, `end` long"
CANDIDATE_DDL = f"{SPAN_DDL}, found boolean, n long, label double, " + ", ".join(f"{f} double" for f in FEATURES)


def _examined(text: str, spans: list[tuple[int, int, int]]) -> Iterator[dict]:
    """The candidates of a text with their features, and ``n``, how many a row stands for.

    Those that fail the check of their kind serve only as counterexamples. They are counted by
    their features, have no place, and pass for found so that they are never judged. So does
    one that overlaps a pattern's span.
    """
    spans = sorted(spans, key=lambda s: s[1])
    starts, ends = [s[1] for s in spans], list(accumulate((s[2] for s in spans), max))
    last, seen, failed = -1, set(), Counter()
    for candidate in candidates(text):
        kind, start, end = candidate
        if start != last:
            last, seen = start, set()
        if candidate in seen:
            continue
        seen.add(candidate)
        span, before, format_ = text[start:end], bisect_left(starts, end), features(text, kind, start, end)
        if (kind != PHONE or span[0] == "+") and _valid(kind, span):
            yield {"kind": kind, "start": start, "end": end, "found": before > 0 and ends[before - 1] > start,
                   "n": 1, "label": float(_alone(kind, span)), **dict(zip(FEATURES, format_, strict=True))}
            continue
        failed[tuple(format_)] += 1
        if len(failed) >= BATCH_ROWS:
            yield from _counterexamples(failed)
            failed.clear()
    yield from _counterexamples(failed)


def _counterexamples(failed: Counter) -> Iterator[dict]:
    for format_, n in failed.items():
        yield {"kind": int(format_[0]), "found": True, "n": n, "label": 0.0, **dict(zip(FEATURES, format_, strict=True))}


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text a row with its pattern spans, then one for each of its candidates."""
    held: list[dict] = []
    for batch in batches:
        ids = batch.column("id")
        for at, (row, text) in enumerate(zip(batch.column("row").to_pylist(), batch.column("text"))):
            text = text.as_py()
            spans = sorted(pattern_spans(text))
            held.append({"row": row, "at": at, "spans": [
                dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]})
            for candidate in _examined(text, spans):
                held.append({"row": row, "at": at, "candidate": candidate})
                if len(held) >= BATCH_ROWS:
                    yield _as_batch(held, ids)
                    held = []
        yield _as_batch(held, ids)
        held = []


def _as_batch(rows: list[dict], ids: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array([r["row"] for r in rows], pa.int64()), ids.take(pa.array([r["at"] for r in rows], pa.int64())),
        pa.array([r.get("spans") for r in rows], pa.list_(SPAN)),
        pa.array([r.get("candidate") for r in rows], CANDIDATE)], ["row", "id", "spans", "candidate"])


def _examples(proposed: DataFrame) -> DataFrame:
    """How many candidates (``n``) have the same features and label, in the calibrating share
    and in the rest."""
    calibrates = F.pmod(F.xxhash64("row", *FEATURES), F.lit(100)) < int(100 * CALIBRATION)
    keys = ["calibrates", "label", *FEATURES]
    return stored(proposed.withColumn("calibrates", calibrates).groupBy(*keys).agg(
        F.sum("n").cast("double").alias("n")).sortWithinPartitions(*keys), "candidates")


def _judged(proposed: DataFrame) -> DataFrame | None:
    """The candidates outside of known spans that the trees accept; None without examples."""
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    examples = vectors.transform(_examples(proposed))
    learned = examples.where("NOT calibrates")
    labels, different = learned.agg(F.count_distinct("label"), F.count(F.lit(1))).first()
    if labels < 2:
        return None
    # Spark looks at the square of maxBins examples to choose where features may be split.
    bins = max(32, isqrt(different) + 1)
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, weightCol="n", maxBins=bins).fit(learned)
    sure = vector_to_array("probability")[1]
    step = F.floor(sure * STEPS)
    held = trees.transform(examples.where("calibrates")).groupBy(step.alias("step")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right"))
    least, n, right = None, 0.0, 0.0
    for row in sorted(held.collect(), reverse=True):  # at most one for each step
        n, right = n + row["n"], right + row["right"]
        if right >= LEAST_PRECISION * n:
            least = row["step"]
    if least is None:
        return None
    judged = trees.transform(vectors.transform(proposed.where("NOT found")))
    return judged.where(step >= least).select("row", "kind", "start", "end", sure.alias("sure"))


def _greedy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of overlapping accepted spans the surest, then the longest.

    Of those of one kind that begin alike only the longest counts: the others are parts of it.
    """
    for batch in batches:
        kept = []
        for spans in batch.column("accepted").to_pylist():
            best: list[tuple[int, int, int]] = []  # start, end and kind, in order
            longest = {(s["kind"], s["start"]): s for s in sorted(spans, key=lambda s: s["end"])}
            for s in sorted(longest.values(), key=lambda s: (-s["sure"], s["start"] - s["end"], s["start"], s["kind"])):
                at = bisect(best, (s["start"], s["end"], -1))
                if (not at or best[at - 1][1] <= s["start"]) and (at == len(best) or best[at][0] >= s["end"]):
                    best.insert(at, (s["start"], s["end"], s["kind"]))
            kept.append([{"kind": k, "start": a, "end": b} for a, b, k in best])
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.list_(SPAN))], ["row", "added"])


def find_personal_data(docs: DataFrame, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row for each input row: identifier, ``spans`` of the patterns and ``added`` ones.

    Both are arrays of kind (an index into ``KINDS``), start and end in characters, end
    exclusive, sorted. A null text is empty and has none. Rows may repeat; other columns are
    ignored.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_col].alias("id"),
                       text_or_empty(text).alias("text"))
    schema = f"row long, id {rows.schema['id'].dataType.simpleString()}, " \
             f"spans array<struct<{_struct(SPAN_DDL)}>>, candidate struct<{_struct(CANDIDATE_DDL)}>"
    searched = stored(rows.mapInArrow(_search, schema), "personal-data")
    found = searched.where("spans IS NOT NULL")
    accepted = _judged(searched.where("candidate IS NOT NULL").select("row", "candidate.*"))
    none = F.lit([]).cast(found.schema["spans"].dataType)
    if accepted is None:
        return found.select(F.col("id").alias(id_col), "spans", none.alias("added"))
    added = accepted.groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end", "sure")).alias("accepted")) \
        .mapInArrow(_greedy, f"row long, added array<struct<{_struct(SPAN_DDL)}>>")
    return found.join(added, "row", "left").select(
        F.col("id").alias(id_col), "spans", F.array_sort(F.coalesce("added", none)).alias("added"))


def _struct(fields: str) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in (f.rsplit(" ", 1) for f in fields.split(", ")))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.lit(KINDS), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document: counts by kind, and where it stands."""
    found = find_personal_data(read_corpus(spark, data_dir, "documents"))

    def count(kind: int) -> Column:  # filter() would take a second argument of a lambda for the place
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("spans")), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("spans", "added"))).alias("spans"))
