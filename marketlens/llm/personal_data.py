"""Find and redact personal data: sure formats first, then scored candidates.

Four kinds are found: email, ip, card and phone.  Spans in a well-formed notation
(`sure_spans`) are always reported.  High-recall generators then propose further
spans in looser notations: spelled-out addresses, numbers without country code,
cards with a typing error.  Proposals may overlap.  Boosted trees score each one by
its format and by the words around it, and a threshold per kind, calibrated on
held-out examples, decides which are reported.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.arrow_columns import add_columns

KINDS = ["email", "ip", "card", "phone"]
Span = tuple[int, int, int]  # start, place in KINDS, end (exclusive), in code points

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match may only begin where a run of digits begins, which keeps long runs linear.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in reversed(digits)]
    doubled[1::2] = [2 * d - 9 if d > 4 else 2 * d for d in doubled[1::2]]
    return sum(doubled) % 10 == 0


def sure_spans(text: str) -> list[Span]:
    """Spans in well-formed notation, by start and kind; leftmost matches per kind, each tested once."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m.group().split(".")]
        if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = _digits(m.group())
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


_DOT = r"(?: ?[\[({<] ?(?:dot|DOT|Dot) ?[\])}>] ?| (?:dot|DOT) |{plain})[A-Za-z0-9-]{2,63}"
_HOST = r"[A-Za-z0-9-]{1,63}"
#: Looser notations by kind.  Each pattern starts with a rare character, a digit or "at" and has bounded length.
GENERATORS = [
    # "at" in brackets, or bare before a host without spaces around its dots.
    (0, re.compile(r"[aA][tT](?:(?<=[ \[({<][aA][tT]) ?[\])}>] ?" + _HOST + "(?:" + _DOT.replace("{plain}", r" ?\. ?") + "){1,4}"
                   r"|(?<= [aA][tT]) " + _HOST + "(?:" + _DOT.replace("{plain}", r"\.") + "){1,4})")),
    (1, re.compile(r"[0-9](?<![0-9.][0-9])[0-9]{0,2}(?: \. ?|\[\.\]|, ?)[0-9]{1,3}(?:(?: \. ?|\[\.\]|, ?)[0-9]{1,3}){2}(?![0-9])")),
    (2, re.compile(r"[0-9](?<![0-9][0-9])(?:[ .-]?[0-9]){11,18}(?![0-9])")),
    (3, re.compile(r"[(0-9](?<![0-9+][(0-9])(?:[ ()./-]{0,3}[0-9]){5,13}(?![0-9])")),
]
#: The name before a spelled-out sign, up to its "at": with an opening bracket, and without.
NAMES = {True: re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[\[({<] ?$"), False: re.compile(r"[A-Za-z0-9._%+-]{1,64} $")}
CUES = [
    ("mail", "e-mail", "contact", "write to", "reach"), ("ip", "host", "server", "address", "login from"),
    ("card", "visa", "mastercard", "credit", "payment"), ("tel", "phone", "call", "mobile", "fax", "whatsapp"),
    ("order", "invoice", "no.", "number", "ref", "isbn", "serial", "version", "total", "price", "part", "id"),
]
FEATURES = ["kind", "digits", "length", "groups", "longest_group", "luhn", "parentheses", "zero_or_plus", "spelled", "cue_email",
            "cue_ip", "cue_card", "cue_phone", "cue_other", "slashes", "first_group", "last_group", "spelled_dot", "brackets", "year"]
CONTEXT = 24


def candidates(text: str, taken: list[Span]) -> list[tuple[Span, list[float]]]:
    """Proposed spans that do not touch `taken`, with their features."""
    taken = sorted(taken)
    starts, furthest = [s for s, _, _ in taken], [0, *accumulate((e for _, _, e in taken), max)]
    proposed = []
    for kind, pattern in GENERATORS:
        for m in pattern.finditer(text):
            start, end = m.span()
            if kind == 0:
                from_ = max(0, start - 67)
                name = NAMES[text[start + 2 : start + 4].strip()[:1] in tuple("])}>")].search(text[from_:start])
                if not name:
                    continue
                start = from_ + name.start()
            # Of the spans that begin before this one's end, none may reach beyond its start.
            if furthest[bisect_left(starts, end)] <= start:
                proposed.append(((start, kind, end), _features(text, start, kind, end)))
    return proposed


def _features(text: str, start: int, kind: int, end: int) -> list[float]:
    body, before = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    groups = re.findall("[0-9]+", body)
    digits = "".join(groups)
    cues = [float(any(re.search(rf"(?<![a-z]){re.escape(w)}", before) for w in words)) for words in CUES]
    return [
        float(kind), float(len(digits)), float(end - start), float(len(groups)), float(max(map(len, groups), default=0)),
        float(len(digits) > 11 and passes_luhn(digits)), float("(" in body), float(body[0] in "0+"), float("at" in body.lower()), *cues,
        float(body.count("/")), float(len(groups[0]) if groups else 0), float(len(groups[-1]) if groups else 0),
        float(bool(re.search("[ \\[({<]dot", body.lower()))), float(any(c in body for c in "[({<")),
        float(any(len(g) == 4 and g[:2] in ("19", "20") for g in groups)),
    ]


def labelled_examples(seed: int = 7, size: int = 6000) -> list[tuple[str, int, int, float]]:
    """Training texts made up for this purpose: (text, kind, start of the span, 1 if personal)."""
    rnd = random.Random(seed)
    words = "the letter of and was here when some other people went along with this very old house".split()

    def number(pattern: str) -> str:
        return re.sub("9", lambda _: str(rnd.randint(0, 9)), pattern)

    personal = {
        0: (["jo.reed99 [at] example [dot] com", "ann (at) mail9.example.org", "lee_9 [at] example.net", "kim[at]example.com", "jo.reed99(at)example(dot)org",
             "ann at example dot com", "lee_9 at mail dot example dot net", "kim.lee at example.com"], CUES[0] + ("",)),
        1: (["99 . 99 . 9 . 99", "10[.]99[.]9[.]99"], CUES[1]),
        2: (["9999 9999 9999 9999", "9999-9999-9999-9999", "9999999999999999", "9999.9999.9999.9999"], CUES[2]),
        3: (["(999) 555-9999", "999-555-9999", "0999 555 9999", "09999 999999", "099/99999999", "0999 / 999999", "999-9999", "555 9999",
             "99 99 99", "999999"], CUES[3]),
    }
    other = {
        0: (["(at) noon", "(at) example", "[at] 9.99", "look at example.com", "sold at 9.99", "stay at 99.99", "was at shop.example.org"],
            ("met", "price", "")),
        1: (["9, 99, 99, 9", "99, 9, 9, 99"], CUES[4] + ("", "scores")),
        2: (["9999999999999999", "9999999999999", "9999-9999-9999-9"], CUES[4] + ("", "", "")),
        3: (["9999999999", "999-9-99-999999", "2099-09-99 99.99", "99999999999", "2099-09-99", "09/09/2099", "99.09.2099", "1999-2099",
             "2099/99", "999999", "9999999", "99 999 999", "999.999", "999-9999"], CUES[4] + ("", "", "")),
    }
    made = []
    for _ in range(size):
        label = rnd.random() < 0.5
        kind = rnd.randrange(4)
        forms, cues = (personal if label else other)[kind]
        lead = " ".join(rnd.choices(words, k=4)) + " " + rnd.choice(cues) + rnd.choice([" ", ": ", " is "])
        text = lead + number(rnd.choice(forms)) + " " + " ".join(rnd.choices(words, k=3))
        for (start, found, _), _features_of in candidates(text, []):
            made.append((text, found, start, float(label and found == kind)))
    return made


@dataclass(frozen=True)
class CandidateModel:
    """Boosted trees as nested (feature, threshold, left, right) or leaf values, and a threshold per kind."""

    trees: list
    weights: list[float]
    thresholds: list[float]

    def margins(self, features: np.ndarray) -> np.ndarray:
        def value(node, rows: np.ndarray) -> np.ndarray:
            if isinstance(node, float):
                return np.full(len(rows), node)
            feature, threshold, left, right = node
            goes_left = rows[:, feature] <= threshold
            out = np.empty(len(rows))
            out[goes_left], out[~goes_left] = value(left, rows[goes_left]), value(right, rows[~goes_left])
            return out

        return sum(w * value(tree, features) for tree, w in zip(self.trees, self.weights))


def _nested(node):
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    return node.split().featureIndex(), float(node.split().threshold()), _nested(node.leftChild()), _nested(node.rightChild())


def train_candidate_model(spark: SparkSession, precision: float = 0.97) -> CandidateModel:
    """Fit the trees on three quarters of the made-up examples and calibrate thresholds on the rest.

    A kind's threshold is the lowest score from which on held-out candidates
    are personal data with at least the given precision.
    """
    rows = []
    for text, kind, start, label in labelled_examples():
        rows += [(f, label) for (s, k, _), f in candidates(text, []) if (s, k) == (start, kind)]
    cut = len(rows) * 3 // 4
    table = spark.createDataFrame(rows[:cut], "f array<double>, label double").select(array_to_vector("f").alias("f"), "label")
    fitted = GBTClassifier(featuresCol="f", labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(table.coalesce(1))
    model = CandidateModel([_nested(t._call_java("rootNode")) for t in fitted.trees], list(fitted.treeWeights), [])

    held, labels = np.array([f for f, _ in rows[cut:]]), np.array([label for _, label in rows[cut:]])
    margins, thresholds = model.margins(held), []
    for kind in range(len(KINDS)):
        mine = held[:, 0] == kind
        order = np.argsort(-margins[mine], kind="stable")
        scores, hits = margins[mine][order], np.cumsum(labels[mine][order])
        last_of_tie = np.append(scores[1:] != scores[:-1], True)[: len(scores)]
        good = np.flatnonzero(last_of_tie & (hits >= precision * np.arange(1, len(scores) + 1)))
        thresholds.append(float(scores[good[-1]]) if len(good) else float("inf"))
    return CandidateModel(model.trees, model.weights, thresholds)


def added_spans(text: str, taken: list[Span], model: CandidateModel) -> list[Span]:
    """Proposals above their kind's threshold; of overlapping ones the best scored stays."""
    proposed = candidates(text, taken)
    if not proposed:
        return []
    margins = model.margins(np.array([f for _, f in proposed]))
    # These never overlap, so a span can only meet its neighbours.
    chosen: list[Span] = []
    for _, span in sorted((-m, span) for m, (span, _) in zip(margins, proposed) if m >= model.thresholds[span[1]]):
        at = bisect_left(chosen, span)
        if (at == 0 or chosen[at - 1][2] <= span[0]) and (at == len(chosen) or span[2] <= chosen[at][0]):
            chosen.insert(at, span)
    return chosen


def redact(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in angle brackets; overlapping spans become one, named by the first."""
    parts, end, mark = [], 0, None
    for start, kind, stop in sorted(spans):
        if mark is None or start >= end:
            parts += [text[end:start], f"<{KINDS[kind].upper()}>"]
            mark = kind
        end = max(end, stop)
    return "".join(parts) + text[end:]


#: Every span holds a digit, an @ or a spelled-out one.
_MARKED = r"[0-9@]|[ \[({<][aA][tT](?: ?[\])}>]| [A-Za-z0-9-]+(?:\.| ?[\[({<] ?(?i:dot)| (?i:dot) ))"


def find_personal_data(docs: DataFrame, model: CandidateModel, text_col: str = "text", spans: str = "spans",
                       redacted: bool = False) -> DataFrame:
    """Add `spans`, an array of (kind, start, end, sure) per row, ordered by start and kind.

    `start` and `end` are code points, end exclusive; `sure` tells well-formed
    notation from accepted candidates.  Whole texts are searched; a null text
    has no spans.  With `redacted`, the text column holds the text with the
    spans replaced (null stays null).  All other columns and rows are kept; a
    column already named `spans` is replaced.
    """
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("sure", pa.bool_())]))

    def search(inputs: list[pa.Array]) -> list[pa.Array]:
        texts, found, changed = inputs[0], [[]] * len(inputs[0]), {}
        marked = pc.fill_null(pc.match_substring_regex(texts, _MARKED), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(marked):
            text = texts[i].as_py()
            sure = sure_spans(text)
            both = sorted([(s, True) for s in sure] + [(s, False) for s in added_spans(text, sure, model)])
            if both:
                found[i] = [{"kind": KINDS[k], "start": s, "end": e, "sure": flag} for (s, k, e), flag in both]
                if redacted:
                    changed[i] = redact(text, [s for s, _ in both])
        columns = [pa.array(found, span_type)]
        if redacted:
            columns.append(pa.array([changed[i] if i in changed else t.as_py() for i, t in enumerate(texts)], pa.string()))
        return columns

    added = {spans: "array<struct<kind:string,start:int,end:int,sure:boolean>>"} | ({text_col: "string"} if redacted else {})
    return add_columns(docs, [F.col(text_col).cast("string")], lambda: search, added)
