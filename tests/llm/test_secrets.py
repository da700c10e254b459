"""Secret spans against Python's regular expressions.  All credentials here are made up."""

from __future__ import annotations

import hashlib
import random
import re

from chatpulse.llm.secrets import find_secrets, redact_secrets, secret_report

BASE = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}
KEEP = {
    "assign": lambda m: len(m[2]) >= 6,
    "access": lambda m: len(m[0]) >= 20,
    "hex": lambda m: len(m[0]) >= 24,
}


def base_spans(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(BASE.items()) for m in p.finditer(text) if KEEP[kind](m))


def made_up_docs() -> dict[int, str | None]:
    rng = random.Random(8)

    def pick(letters: str, n: int) -> str:
        return "".join(rng.choice(letters) for _ in range(n))

    docs: dict[int, str | None] = {
        0: None,
        1: "",
        2: "secret=token:xyz123456 and Token = 'abcdefg' 🙂 api_key:\"short",
        3: "password=abc password==x/y.z_1-2 apikey:123456",
        4: "🙂🙂é AKIA" + "Q" * 16 + " AKIAAKIA AKIA" + "Z" * 15,
        5: "0123456789abcdef01234567" + "x" + "f" * 23 + " " + "e" * 40,
        6: "token=" * 40 + "done",
    }
    for d in range(7, 120):
        words = [pick("aeioustrnlm", rng.randrange(2, 25)) for _ in range(80)]
        words[40:40] = rng.choice([[], [f'token = "{pick("0123456789abcdef", 40)}"'], ["AKIA" + pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16)]])
        docs[d] = " ".join(words)
    docs[200] = "the upload used " + pick("0123456789abcdef", 22) + " for it"  # too short for a known form
    docs[201] = "keys AKIA" + pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 16) + "/" + pick("0123456789abcdef", 22) + " end"
    docs[202] = pick("0123456789abcdef", 32) + "/" + pick("0123456789abcdef", 22)
    return docs


# What the models find, next to known forms or alone.
RANDOM = {5: ["random:24:48"], 200: ["random:16:38"], 201: ["random:25:48"], 202: ["random:32:55"]}


def test_known_forms_and_random_strings(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for r in secret_report(frame).collect():
        spans = base_spans(docs[r.doc_id] or "")
        listed = ",".join(f"{list(BASE)[k]}:{a}:{b}" for a, k, b in spans)
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        added = [s for s in r.spans.split(",") if s.startswith("random")]
        assert [s for s in r.spans.split(",") if s and s not in added] == [s for s in listed.split(",") if s]
        assert added == RANDOM.get(r.doc_id, [])


def test_redaction(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame([(d, t, "own") for d, t in docs.items()], "doc_id long, text string, secret_spans string")
    clean = redact_secrets(frame)
    assert clean.columns == frame.columns
    for r in clean.collect():
        text = docs[r.doc_id]
        if r.doc_id != 200 and not base_spans(text or ""):
            assert r.text == text
        else:
            assert "[redacted]" in r.text and not base_spans(r.text)


def test_redaction_leaves_no_secret_beside_a_known_form(spark):
    frame = spark.createDataFrame(list(made_up_docs().items()), "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_secrets(frame).filter("doc_id > 200").collect()}
    assert clean == {201: "keys [redacted][redacted] end", 202: "[redacted][redacted]"}


def test_half_a_megabyte_without_a_break(spark):
    """An embedded file, made up for the test; a scan that starts anew for each character would take hours."""
    samples = spark.createDataFrame(list(made_up_docs().items()), "doc_id long, text string")
    size, draw = 500_000, random.Random(3)
    pieces = ["".join(draw.choices("0123456789abcdef", k=19)) + "/" for _ in range(size // 20)]
    frame = spark.createDataFrame([("é " + "".join(pieces),)], "text string")
    spans = find_secrets(frame, samples=samples).first().secret_spans
    assert [tuple(s) for s in spans if s.kind == 3] == [(2, 3, size + 2)]


def test_no_documents(spark):
    assert secret_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
