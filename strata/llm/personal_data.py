"""Find e-mail addresses, IP addresses, payment cards and phone numbers in text.

Patterns find what is written as usual. A character tagger (see ``char_tagger``) adds
what they miss, such as a card number grouped by dots or a phone number without its
country. It reads overlapping windows of the text, and of what it finds in them the
set of spans with the highest total score is kept that doesn't overlap.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.char_tagger import PAD, CharTagger, Span, spans_of, symbols, tag_row, train
from strata.llm.words import portions
from strata.session import shared_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where its digits start, so long numbers are looked at once.
NUMBERS = {
    IP: re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    CARD: re.compile(r"[0-9](?:[ -]?[0-9])++"),
    PHONE: re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

#: Every span holds one of these, so windows without them need no tagger.
TELLING = re.compile("[0-9@]")
WINDOW, STRIDE = 128, 64
#: Windows that are tagged at a time.
ROWS = 256


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def passes(kind: int, text: str) -> bool:
    """The rule that a number of this kind keeps beside its pattern."""
    if kind == IP:
        parts = [part.lstrip("0") for part in text.split(".")]
        return all(len(part) < 4 and int(part or 0) < 256 for part in parts)
    digits = digits_of(text)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == CARD else 9 <= len(digits) <= 15


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and place: the leftmost matches of each kind that don't overlap."""
    out, last = [], 0
    for match in DOMAIN.finditer(text):
        start = last + len(text[last : match.start()].rstrip(LOCAL))
        if start < match.start():
            out.append((EMAIL, start, match.end()))
            last = match.end()
        else:
            last = match.start() + 1
    for kind, pattern in NUMBERS.items():
        out += [(kind, *match.span()) for match in pattern.finditer(text) if passes(kind, match.group())]
    return out


def reads_as(kind: int, text: str) -> bool:
    """Whether a text is of this kind once its spacing and grouping are put right."""
    if kind == EMAIL:
        tight = re.sub(r"\s*([@.])\s*", r"\1", text)
        return pattern_spans(tight)[:1] == [(EMAIL, 0, len(tight))]
    if kind == IP:
        tight = re.sub(r"\s", "", text)
        return bool(NUMBERS[IP].fullmatch(tight)) and passes(IP, tight)
    return bool(re.fullmatch(r"[+(]?[0-9](?:[ ()._/-]{0,3}[0-9])+", text)) and passes(kind, text)


def whole_words(kind: int, text: str, start: int, end: int) -> tuple[int, int]:
    """The span, widened so that it cuts no number, or no name of an address."""
    before, after = (LOCAL, LOCAL[:62]) if kind == EMAIL else (LOCAL[52:62], LOCAL[52:62])
    head, tail = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    return start - len(head) + len(head.rstrip(before)), end + len(tail) - len(tail.lstrip(after))


def rewritten(kind: int, text: str, rng: np.random.Generator) -> str:
    """The same address or number, grouped or spaced in a way that the patterns miss."""
    if kind == EMAIL:
        return text.replace("@", [" @ ", "@ ", " @"][rng.integers(3)])
    if kind == IP:
        return text.replace(".", [" . ", ". "][rng.integers(2)])
    digits, mark = digits_of(text), "._/"[rng.integers(3)]
    if kind == CARD:
        return mark.join(digits[i : i + 4] for i in range(0, len(digits), 4))
    local = digits[-10:]
    return [f"({local[:-7]}) {local[-7:-4]}-{local[-4:]}", f"{local[:-7]}{mark}{local[-7:-4]}{mark}{local[-4:]}"][rng.integers(2)]


def labelled_windows(docs: DataFrame, per_kind: int = 400) -> list[tuple[str, list[Span]]]:
    """About ``per_kind`` windows around spans of each kind, and as many around other digits.

    They are drawn by hash from the whole ``text`` column, labelled by the patterns.
    Only this sample reaches the caller, whatever the size of the table.
    """
    schema = "kind int, window string, spans array<struct<kind:int,start:int,end:int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                places = [(kind, start) for kind, start, _ in spans]
                places += [(-1, m.start()) for m in re.finditer("[0-9]+", text or "") if not any(a <= m.start() < b for _, a, b in spans[:100])]
                for kind, at in places:
                    begin = max(0, at - (at * 31 + len(text)) % (WINDOW // 2))
                    inside = [(k, a - begin, b - begin) for k, a, b in spans if begin <= a and b <= begin + WINDOW]
                    rows.append((kind, text[begin : begin + WINDOW], inside))
            yield pa.RecordBatch.from_pylist(
                [{"kind": k, "window": w, "spans": [dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans]} for k, w, spans in rows],
                pa.schema([("kind", pa.int32()), ("window", pa.string()),
                           ("spans", pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])))]))

    shared_dir(docs.sparkSession)
    windows = docs.select("text").mapInArrow(cut, schema).checkpoint()
    counts = {r["kind"]: r["count"] for r in windows.groupBy("kind").count().collect()}
    drawn = F.pmod(F.xxhash64("window"), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*(F.lit(x) for kind, n in counts.items() for x in (kind, per_kind / n))), F.col("kind")) if counts else F.lit(0.0)
    sample = windows.where(drawn < share).dropDuplicates(["window"]).orderBy("kind", "window").collect()
    return [(r["window"], [tuple(s) for s in r["spans"]]) for r in sample]


def fit_tagger(labelled: list[tuple[str, list[Span]]], seed: int = 1) -> CharTagger:
    """A tagger trained on labelled texts of up to a window's length, as they are and with their spans rewritten."""
    rng = np.random.default_rng(seed)
    codes, tags = [], []
    for text, spans in labelled:
        for change in (0, 0.9, 0.9):
            out, marked, at = "", [], 0
            for kind, start, end in sorted(spans, key=lambda s: s[1]):
                if start < at:
                    continue  # one text can read as two kinds
                found = text[start:end]
                out += text[at:start]
                new = rewritten(kind, found, rng) if rng.random() < change else found
                marked.append((kind, len(out), len(out) + len(new)))
                out, at = out + new, end
            out = (out + text[at:])[:WINDOW]
            marked = [(kind, start, min(end, WINDOW)) for kind, start, end in marked if start < WINDOW]
            codes.append(np.pad(symbols(out), (0, WINDOW - len(out)), constant_values=PAD))
            tags.append(tag_row(marked, WINDOW))
    return train(np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW), len(KINDS), seed=seed)


def windows_to_read(text: str) -> list[int]:
    """Where windows start that hold a telling character."""
    starts = set()
    for at in {m.start() // STRIDE for m in TELLING.finditer(text)}:
        starts |= {at * STRIDE, max(0, at - 1) * STRIDE}
    return sorted(starts)


def best_set(found: list[tuple[float, Span]]) -> list[Span]:
    """Of scored spans, those that don't overlap and have the highest total score."""
    found = sorted(set(found), key=lambda x: (x[1][2], x[1][1], x[1][0], x[0]))
    ends = [span[2] for _, span in found]
    total, taken = [0.0], []
    for i, (score, span) in enumerate(found):
        free = bisect_right(ends, span[1], hi=i)  # spans that end before this one starts
        taken.append(free if total[free] + score > total[i] else -1)
        total.append(max(total[i], total[free] + score))
    out, i = [], len(found)
    while i:
        if taken[i - 1] < 0:
            i -= 1
        else:
            out.append(found[i - 1][1])
            i = taken[i - 1]
    return out[::-1]


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[float, Span]]]:
    """Spans that the tagger sees in the windows of each text, with their scores."""
    out: list[list[tuple[float, Span]]] = [[] for _ in texts]
    places = [(i, start) for i, text in enumerate(texts) for start in windows_to_read(text)]
    for at in range(0, len(places), ROWS):
        part = places[at : at + ROWS]
        codes = np.full((len(part), WINDOW), PAD, np.int16)
        for row, (i, start) in zip(codes, part, strict=True):
            found = symbols(texts[i][start : start + WINDOW])
            row[: len(found)] = found
        for (i, start), tags, gain in zip(part, *tagger.decode(codes), strict=True):
            for kind, a, b in spans_of(tags):
                begin, end = whole_words(kind, texts[i], start + a, start + b)
                if reads_as(kind, texts[i][begin:end]):
                    out[i].append((round(float(gain[a:b].sum()), 3), (kind, begin, end)))
    return out


def all_spans(texts: list[str], tagger: CharTagger) -> list[list[tuple[Span, bool]]]:
    """Each text's spans by kind and place, and whether a pattern found them."""
    out = []
    for text, seen in zip(texts, tagged_spans(texts, tagger), strict=True):
        sure = pattern_spans(text)
        by_start = sorted((start, end) for _, start, end in sure)
        starts, reach = [s for s, _ in by_start], [0]
        for _, end in by_start:
            reach.append(max(reach[-1], end))
        # the furthest end of all pattern spans that start before this one ends
        free = [x for x in seen if reach[bisect_right(starts, x[1][2] - 1)] <= x[1][1]]
        out.append(sorted([(span, True) for span in sure] + [(span, False) for span in best_set(free)]))
    return out


def find_personal_data(docs: DataFrame, tagger: CharTagger) -> DataFrame:
    """``row`` (the whole input row) and ``spans`` for each row of ``docs``, over the whole ``text``.

    ``spans`` are structs of ``kind``, ``start``, ``end`` (code points, the end is
    exclusive) and ``by_pattern``, by kind in the order of ``KINDS``, then by place.
    Pattern matches of different kinds may overlap; what the tagger adds overlaps nothing.

    A null text is empty and has no spans. Every row has its own result, repeated ones
    too. An empty table gives an empty result.
    """
    fields = ("kind", "start", "end", "by_pattern")
    found_type = pa.list_(pa.struct(list(zip(fields, (pa.string(), pa.int64(), pa.int64(), pa.bool_()), strict=True))))

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole, "text"):
                spans = all_spans([text or "" for text in batch.column("text").to_pylist()], tagger)
                found = [[dict(zip(fields, (KINDS[kind], start, end, sure), strict=True)) for (kind, start, end), sure in row] for row in spans]
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found, found_type)], ["row", "spans"])

    rows = docs.select(F.struct("*").alias("row"), "text")
    spans = F.lit(None).cast("array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")
    return rows.mapInArrow(marked, rows.select("row", spans.alias("spans")).schema)
