"""Find secrets in texts: known forms by pattern, others by how random their characters look.

Known forms are assignments to a password-like name, access key ids and long hexadecimal strings.
Their values, found in the corpus itself, serve as labelled samples of random strings; other long
words are the samples of ordinary identifiers.  Two character Markov models are counted from all
of them, and a long string is reported when its characters are far likelier under the first.

Everything runs as Spark SQL functions.  What is collected is the table of character pairs, whose
size is bounded by the alphabet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
# Kinds in the order in which spans with one start are listed; the last is found by the models.
KINDS = ("assign", "access", "hex", "random")
MIN_VALUE = 6  # shortest assigned value that counts

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_LONG = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}+"
MIN_SAMPLE = 12  # shortest word that serves as a sample of ordinary identifiers
MIN_RANDOM = 20  # shortest string that the models judge
MIN_RATIO = 15.0  # log-likelihood ratio from which a string counts as random
_SPAN = "struct<start:bigint,kind:int,end:bigint>"
_SPANS = f"array<{_SPAN}>"


def _spans(text: Column, pattern: str, kind: int, value_group: int = 0, keep=None) -> Column:
    """Spans of all matches, in code points, whose value passes `keep`.

    The pieces between the matches and the matches themselves add up to the text, which gives
    each match its place.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), found.alias("found"), values.alias("value")
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")).cast(_SPAN)
        kept = part["found"].isNotNull()
        if keep is not None:
            kept &= keep(part["value"])
        return F.struct(
            end.cast("long").alias("at"),
            F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast(_SPANS)
    state = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, state, step, lambda s: s["spans"])).otherwise(none)


def _known(text: Column) -> Column:
    return F.concat(
        _spans(text, ASSIGN, 0, 2, lambda value: F.length(value) >= MIN_VALUE),
        _spans(text, ACCESS, 1),
        _spans(text, HEX, 2),
    )


def _cut(text: Column, span: Column) -> Column:
    return F.substring(text, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int"))


def _replace(text: Column, spans: Column, fill) -> Column:
    """`text` with its sorted `spans` replaced.

    `fill(new, size)` gives what stands for a span: `new` is false where an earlier span overlaps it,
    and `size` is the number of characters that no earlier span has.
    """

    def step(state: Column, span: Column) -> Column:
        begin, end = F.greatest(state["at"], span["start"]), F.greatest(state["at"], span["end"])
        before = _cut(text, F.struct(state["at"].alias("start"), begin.alias("end")))
        part = fill(span["start"] >= state["at"], (end - begin).cast("int"))
        return F.struct(end.alias("at"), F.concat(state["parts"], F.array(before, part)).alias("parts"))

    def finish(state: Column) -> Column:
        rest = F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(state["parts"], ""), rest)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def character_ratios(docs: DataFrame, text: str = "text") -> list[float]:
    """Log-likelihood ratio of each pair of characters: random strings against ordinary words.

    Entry 67 * i + j belongs to character i followed by character j of the alphabet.  All texts
    are counted.  Pairs that neither kind of sample has get a ratio near zero.
    """
    body = F.col(text)
    values = F.concat(
        F.regexp_extract_all(body, F.lit(ASSIGN), F.lit(2)),
        F.regexp_extract_all(body, F.lit(ACCESS), F.lit(0)),
        F.regexp_extract_all(body, F.lit(HEX), F.lit(0)),
    )
    form = f"{ASSIGN}|(?-i:{ACCESS}|{HEX})"
    secret = F.when(body.rlike(form), values).otherwise(F.array().cast("array<string>"))
    # A word that holds a known form is no ordinary identifier, and often has another secret beside it.
    words = F.filter(F.regexp_extract_all(body, F.lit(_LONG % MIN_SAMPLE), F.lit(0)), lambda w: ~w.rlike(form))
    samples = docs.select(secret.alias("secret"), words.alias("words")).select(
        F.explode(
            F.concat(
                F.transform("secret", lambda s: F.struct(s.alias("sample"), F.lit(True).alias("random"))),
                F.transform(F.array_except("words", "secret"), lambda s: F.struct(s.alias("sample"), F.lit(False).alias("random"))),
            )
        ).alias("x")
    )
    # Equal samples are counted once each time they occur, but cut into pairs only once.
    counted = samples.groupBy("x.sample", "x.random").count().filter(F.length("sample") >= MIN_SAMPLE)
    overlapping = F.regexp_extract_all("sample", F.lit("(?=(..))"), F.lit(1))
    pairs = counted.select("random", "count", F.explode(overlapping).alias("pair"))
    seen = pairs.groupBy("pair").agg(
        F.sum(F.when(F.col("random"), F.col("count")).otherwise(0)).alias("random"),
        F.sum(F.when(F.col("random"), 0).otherwise(F.col("count"))).alias("ordinary"),
    )
    counts = {row.pair: (row.random, row.ordinary) for row in seen.collect()}
    ratios, size = [], len(_ALPHABET)
    for a in _ALPHABET:
        row = [counts.get(a + b, (0, 0)) for b in _ALPHABET]
        random, ordinary = (sum(side) + size for side in zip(*row, strict=True))
        ratios += [math.log((r + 1) / random) - math.log((o + 1) / ordinary) for r, o in row]
    return ratios


def _random(text: Column, ratios: list[float]) -> Column:
    """Spans of long strings that the models take for random."""
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")

    def step(state: Column, character: Column) -> Column:
        code = F.instr(F.lit(_ALPHABET), character) - 1
        ratio = F.get(table, state["last"] * len(_ALPHABET) + code)  # null at the first character
        return F.struct(code.alias("last"), (state["total"] + F.coalesce(ratio, F.lit(0.0))).alias("total"))

    def likely(value: Column) -> Column:
        # Character by character, as finding a place in a string takes longer the further in it lies.
        start = F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("total"))
        return F.aggregate(F.split(value, ""), start, step, lambda state: state["total"]) >= MIN_RATIO

    return _spans(text, _LONG % MIN_RANDOM, 3, 0, likely)


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secret_spans", samples: DataFrame | None = None) -> DataFrame:
    """`docs` with one column more: the spans of secrets as (start, kind, end), sorted.

    Positions count code points and `end` is exclusive; `kind` is an index into KINDS.  Spans of
    the known forms are all there, overlapping or not.  The models judge what is left of a long string
    when known forms are cut out of it; the time grows in step with the string, so embedded files do no harm.  Null texts have no spans.  The models learn from `samples`, or
    from `docs` itself.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    ratios = character_ratios(samples if samples is not None else docs, text)
    found = docs.withColumn(into, F.array_sort(_known(body)))
    # Blanks in place of the known forms leave all other characters where they are.
    rest = _replace(body, F.col(into), lambda new, size: F.repeat(F.lit(" "), size))
    found = found.withColumn(into, F.struct(F.col(into).alias("known"), rest.alias("rest")))
    return found.withColumn(into, F.array_sort(F.concat(F.col(into)["known"], _random(F.col(into)["rest"], ratios))))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: spans of each known form counted, their checksum, and all spans."""
    found = find_secrets(docs.select(doc_id, text), text, "spans")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    known = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select(
        doc_id,
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS[:3])],
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[redacted]") -> DataFrame:
    """`docs` with every secret in its text replaced by `mark`; other texts stay as they are."""
    spans = "secret_spans"
    while spans in map(str.lower, docs.columns):
        spans += "_"
    found = find_secrets(docs, text, spans)
    clean = _replace(F.col(text), F.col(spans), lambda new, size: F.when(new, F.lit(mark)).otherwise(""))
    return found.withColumn(text, clean).select(docs.columns)
