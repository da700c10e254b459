"""Lexicon loading and scoring, with the phrase table of the test lexicon."""

from __future__ import annotations

import pytest
from helpers import epoch, feed, flat, lexicon_lines

from chatpulse.operators import ingest, sentiment
from chatpulse.sources.tables import LEXICON_LINES_SCHEMA

# Phrase, score under the scorer's word rule, score with shortcodes looked up whole.
PHRASES = [
    ("Great, THANKS!", 5, 5),
    ("slow slow slow", -3, -3),
    ("not nice", 2, 2),
    ("well-done team", 0, 0),
    ("build broken :cry:", -4, -5),
    ("build merged :ship_it:", 0, 2),
    ("nice,great", 0, 0),
    (":smile::smile:", 0, 4),
    ("nice build :slow:", 1, 1),
    ("café was nice", 2, 2),
    ("see https://example.com/a.png at 10:30:45", 0, 0),
    ("joined #general", 0, 0),
    ("nice great\tslow\nsmile", 5, 5),
    ("", 0, 0),
    (None, 0, 0),
]


@pytest.fixture()
def phrase_messages(spark):
    values = [flat(epoch(i), "ada", text) for i, (text, _, _) in enumerate(PHRASES)]
    return ingest.feed_messages(feed(spark, values))


def _scores(df):
    return {r["msg_id"]: r["score"] for r in df.collect()}


def test_scoring_sorts_a_message_once_and_not_once_per_word(spark):
    # A made-up message of 3,000 words, two of them in the lexicon.
    text = "great " + "word " * 2998 + "slow"
    messages = ingest.feed_messages(feed(spark, [flat(epoch(1), "ada", text), flat(epoch(2), "bob", None)]))
    lexicon = sentiment.lexicon_load(lexicon_lines(spark))
    parts = sentiment._message_parts(messages, lexicon, emoji=False).collect()
    assert sorted((r._message is not None, r._score or 0) for r in parts) == [(False, -1), (True, 0), (True, 3)]
    rows = sentiment.score_messages(messages, lexicon).orderBy("msg_id").collect()
    assert [(r.user_name, r.text, r.score) for r in rows] == [("ada", text, 2), ("bob", None, 0)]


def test_phrase_scores(spark, phrase_messages):
    lex = sentiment.lexicon_load(lexicon_lines(spark))
    word = _scores(sentiment.message_scores(phrase_messages, lex))
    emoji = _scores(sentiment.message_scores(phrase_messages, lex, emoji=True))
    for i, (text, j1, j2) in enumerate(PHRASES):
        assert word[epoch(i)] == j1, text
        assert emoji[epoch(i)] == j2, text


def test_score_is_additive_and_case_blind(spark):
    lex = sentiment.lexicon_load(lexicon_lines(spark))
    a, b = "Great build, nice", "slow  broken thanks"
    values = [flat(epoch(0), "ada", a), flat(epoch(1), "ada", b), flat(epoch(2), "ada", a + " " + b),
              flat(epoch(3), "ada", (a + " " + b).upper())]
    s = _scores(sentiment.message_scores(ingest.feed_messages(feed(spark, values)), lex))
    assert s[epoch(2)] == s[epoch(0)] + s[epoch(1)] == s[epoch(3)]


def test_lexicon_load_rules(spark):
    lines = [
        (1, "good\t2"),
        (2, "bad\t-3"),
        (3, "good\t4"),
        (4, "no tab here"),
        (5, "meh\tn/a"),
        (6, "fine \t1"),
        (7, ""),
        (8, "Happy\t 3 "),
        (9, "two\ttabs\t1"),
        (10, "\t5"),
    ]
    lex = {r["term"]: r["score"] for r in sentiment.lexicon_load(spark.createDataFrame(lines, LEXICON_LINES_SCHEMA)).collect()}
    assert lex == {"good": 4, "bad": -3, "fine ": 1, "Happy": 3}


def test_unknown_terms_and_learning(spark, phrase_messages):
    lex = sentiment.lexicon_load(lexicon_lines(spark))
    scored = sentiment.score_messages(phrase_messages.limit(12), lex)
    unknown = sentiment.unknown_terms(scored, lex)
    learned = {r["term"]: r for r in sentiment.learn_lexicon(unknown).collect()}
    assert learned["build"]["score_sum"] == -3 and learned["build"]["occurrences"] == 3
    assert learned["thanks!"]["score_sum"] == 5 and learned["thanks!"]["occurrences"] == 1
    assert "great," in learned and "thanks" not in learned


def test_merge_is_associative(spark):
    cols = ["term", "score_sum", "occurrences"]
    a = spark.createDataFrame([("x", 3, 1), ("y", -2, 2)], cols)
    b = spark.createDataFrame([("x", 1, 1), ("z", 5, 5)], cols)
    c = spark.createDataFrame([("y", 2, 1), ("Z", 1, 1)], cols)
    left = sentiment.merge_learned_lexicon(sentiment.merge_learned_lexicon(a, b), c)
    right = sentiment.merge_learned_lexicon(a, sentiment.merge_learned_lexicon(b, c))

    def as_set(df):
        return sorted(tuple(r) for r in df.collect())

    assert as_set(left) == as_set(right)
    got = {r["term"]: (r["score_sum"], r["occurrences"], r["mean_score"]) for r in left.collect()}
    assert got["x"] == (4, 2, 2.0) and got["y"] == (0, 3, 0.0) and got["Z"] == (1, 1, 1.0)


def test_learned_term_candidates_ranking(spark):
    cols = ["term", "score_sum", "occurrences"]
    rows = [("a", 10, 5), ("b", 10, 10), ("c", 50, 10), ("d", -50, 10), ("e", 100, 1), ("f", 5, 5)]
    learned = sentiment.with_mean(spark.createDataFrame(rows, cols))
    out = sentiment.learned_term_candidates(learned, min_occurrences=5, k=2).collect()
    pos = [r["term"] for r in sorted(out, key=lambda r: r["rank"]) if r["side"] == "positive"]
    neg = [r["term"] for r in sorted(out, key=lambda r: r["rank"]) if r["side"] == "negative"]
    assert pos == ["c", "a"]
    assert neg == ["d", "b"]  # b and f tie on mean 1.0: more occurrences first
