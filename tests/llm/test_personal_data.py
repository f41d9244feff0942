"""Personal data: patterns against their plain definition, the tagger on held-out spans, odd texts.

All addresses and numbers here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest

from strata.llm import personal_data as pd
from strata.llm.char_tagger import CharTagger, spans_of, tag_row

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def with_check_digit(digits):
    return next(digits + str(d) for d in range(10) if pd.luhn(digits + str(d)))


def made_up(pick, kind):
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    if kind == pd.EMAIL:
        return f"{pick.choice(['ann', 'bo.li', 'q_7'])}@{pick.choice(['mail', 'post-1'])}.example.{pick.choice(['org', 'com'])}"
    if kind == pd.IP:
        return ".".join(str(pick.randrange(256)) for _ in range(4))
    if kind == pd.CARD:
        return with_check_digit("4" + number(14))
    return f"+{pick.randint(1, 99)} ({number(3)}) 555-{number(4)}"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = ["the", "Version 2.0", "room 12", "über", "a.b", "x@y", "1.2.3", "token 7f3a9", "call", "at", "\n"]
    out = []
    for i in range(600):
        parts = pick.choices(words, k=pick.randint(3, 40))
        parts.insert(pick.randrange(len(parts)), f"call {made_up(pick, i % 4)} at")
        out.append(" ".join(parts))
    return out


@pytest.fixture(scope="module")
def tagger(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts[:450]], "text string").repartition(3)
    return pd.fit_tagger(pd.labelled_windows(docs, per_kind=100))


def test_patterns_equal_their_plain_definition():
    pick = random.Random(4)
    for alphabet in ("a@.-+", "0129.", "019 -", "+19 (.)", "a1@. +-"):
        for _ in range(3000):
            text = "".join(pick.choices(alphabet, k=pick.randint(0, 40)))
            want = [(kind, *m.span()) for kind, p in enumerate(PLAIN) for m in re.finditer(p, text)
                    if kind == pd.EMAIL or pd.passes(kind, m.group())]
            assert pd.pattern_spans(text) == want, text


def test_number_rules():
    assert pd.passes(pd.CARD, "4539 1488 0343 6467") and not pd.passes(pd.CARD, "4539 1488 0343 6468")
    assert pd.passes(pd.IP, "0255.0.0.1") and not pd.passes(pd.IP, "256.0.0.1") and not pd.passes(pd.IP, "9" * 9000 + ".1.1.1")


def test_long_runs_take_no_longer_than_their_length():
    for run in ("a" * 2_000_000, "1" * 2_000_000, "1." * 1_000_000, "@a" * 500_000, "1 " * 1_000_000):
        assert not [s for s in pd.pattern_spans(run) if s[0] in (pd.EMAIL, pd.CARD)]


def test_tags_and_spans_are_inverse():
    spans = [(1, 0, 3), (1, 3, 4), (0, 6, 9)]
    assert spans_of(tag_row(spans, 9)) == spans and spans_of(tag_row([], 5)) == []


def test_gradient_equals_finite_differences():
    rng = np.random.default_rng(0)
    model = CharTagger.new(2, 5, rng)
    codes = rng.integers(0, 130, (3, 9)).astype(np.int16)
    tags = np.array([[0, 1, 2, 0, 3, 4, 4, 0, 0], [1, 2, 2, 2, 0, 0, 0, 3, 4], [0] * 9])
    _, gradient = model.gradient(codes, tags)
    for name, weights in model.weights.items():
        at = np.unravel_index(np.abs(gradient[name]).argmax(), weights.shape)
        old, losses = weights[at], []
        for step in (0.01, -0.01):
            weights[at] = old + step
            losses.append(model.gradient(codes, tags)[0])
        weights[at] = old
        assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, rel=0.02)


def test_tagger_finds_rewritten_spans_in_held_out_texts(tagger, texts):
    rng = np.random.default_rng(1)
    changed, want = [], []
    for text in texts[450:]:
        (kind, start, end), *_ = pd.pattern_spans(text)
        new = pd.rewritten(kind, text[start:end], rng)
        changed.append(text[:start] + new + text[end:])
        want.append((kind, start, start + len(new)))
    found = [[span for span, _ in row] for row in pd.all_spans(changed, tagger)]
    assert np.mean([w in f for w, f in zip(want, found, strict=True)]) > 0.9
    assert sum(map(len, found)) < 1.1 * len(want)
    # nothing is found in the windows that aren't read
    clean = [re.sub("[0-9@]", "x", t) for t in texts]
    assert all(not pd.windows_to_read(t) for t in clean)


def test_spans_across_windows_are_whole(tagger):
    for at in range(pd.STRIDE - 20, pd.STRIDE + 5):
        text = "the call " * 20
        text = text[:at] + " 4539.1488.0343.6467 " + text[at:]
        assert [s for s, _ in pd.all_spans([text], tagger)[0]] == [(pd.CARD, at + 1, at + 20)]


def test_best_set_equals_all_subsets():
    pick = random.Random(6)
    for _ in range(200):
        found = []
        for _ in range(pick.randint(0, 7)):
            start = pick.randrange(12)
            found.append((pick.randint(-2, 9), (0, start, start + pick.randint(1, 5))))
        score = {span: max(s for s, x in found if x == span) for _, span in found}
        free = lambda spans: all(a[2] <= b[1] for a, b in zip(spans, spans[1:], strict=False))
        sets = [sorted((x for i, x in enumerate(score) if m >> i & 1), key=lambda s: s[1:]) for m in range(1 << len(score))]
        best = pd.best_set(found)
        assert free(best) and sum(score[s] for s in best) == max(sum(score[s] for s in x) for x in sets if free(x))


def test_odd_rows(spark, tagger):
    text = "über ann@mail.example.org, 10.0.0.1"
    rows = [(1, None, "x"), (2, "", "x"), (3, text, "x"), (3, text, "x"), (None, "é" * 100_000 + text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = pd.find_personal_data(docs, tagger).collect()
    want = [("email", 5, 25, True), ("ip", 27, 35, True)]
    shift = [(k, a + 100_000, b + 100_000, p) for k, a, b, p in want]
    found = sorted(((r.row.doc_id or 0, [tuple(s) for s in r.spans]) for r in got), key=repr)
    assert found == [(0, shift), (1, []), (2, []), (3, want), (3, want)]
    assert {r.row.spans for r in got} == {"x"}
    assert pd.find_personal_data(docs.where("false"), tagger).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "no data"), (2, None)], "doc_id long, text string")
    assert pd.labelled_windows(docs) == []
    assert [r.spans for r in pd.find_personal_data(docs, pd.fit_tagger([])).collect()] == [[], []]
