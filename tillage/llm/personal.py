"""Personal data in texts: e-mail addresses, IP addresses, payment card numbers and
telephone numbers.

Values in their standard form are found by pattern and check digit.  People also
write them otherwise: "jo at example dot com", a number without "+".  Generators
propose every span that could be such a value, overlapping ones too, and boosted
trees judge them by their form and the text around.  The trees learn from the
standard values, seen without the marks that gave them away, and from numbers that
are plainly something else, or from labelled findings if there are any.  Thresholds
set on examples kept aside decide which spans count.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import stored, with_columns_or_null, written

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: int, start: int, end: int>>"
PROPOSED = "array<struct<kind: int, start: int, end: int, features: array<double>, label: double>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Other ways to write "@" and the points of a host's name.
AT = re.compile(r"\s?[(\[{]\s?(?:at|AT|@)\s?[)\]}]\s?|\s(?:at|AT|@)\s|@\s|\s@")
POINT = r"(?:\s?[(\[{]\s?(?:dot|DOT|\.)\s?[)\]}]\s?|\s(?:dot|DOT)\s|\.)"
SPELT_DOMAIN = re.compile(rf"[A-Za-z0-9-]+(?:{POINT}[A-Za-z0-9-]+)+")
SPELT_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{POINT}[0-9]{{1,3}}){{3}}(?![0-9])")
ADDRESS_MARK = re.compile(r"@|[(\[{]\s?at|dot", re.I)
#: Groups of digits with what numbers are parted by, and the longest spans proposed of them.
DIGITS = re.compile(r"[(]?[0-9]++(?:[ ().\-/_]{1,3}[0-9]++)*")
GROUP = re.compile(r"[(]?[0-9]+")
MOST_GROUPS = 7
COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}[ .-]*")

DATE_OR_TIME = re.compile(r"(?:19|20)\d\d[-/. ][01]?\d[-/. ][0-3]?\d|[0-3]?\d[-/. ][01]?\d[-/. ](?:19|20)\d\d|\d{1,2}:\d\d")
#: Words near a value that speak for each kind, and words and signs that speak for an amount or number of another kind.
CUES = (re.compile(r"mail|contact|write|reach|address", re.I), re.compile(r"\bip\b|host|server|address|login", re.I),
        re.compile(r"card|visa|credit|debit|pay", re.I), re.compile(r"phone|\btel|call|mobile|cell|fax|contact", re.I))
AMOUNT = re.compile(r"[$€£%]|\b(?:usd|eur|kg|km|total|order|item|invoice|version|isbn|no|nr|id|page|year|price)\b", re.I)
#: Characters before and after a span that count as its surroundings.
NEARBY = 32
FEATURES = ("kind", "digits", "groups", "longest", "shortest", "different", "check", "marks", "cue", "amount",
            "date", "joined", "part", "numbers_nearby")

#: One in so many examples is kept aside for the thresholds; the trees learn from all others.
ASIDE = 4
#: Different examples a task holds while the trees are fitted.
TASK_EXAMPLES = 100_000
#: Scores are whole steps of this part of one, so that counts by score stay few however many examples there are.
SCORE_STEPS = 1000
#: Of the examples above a kind's threshold, at least this share must be personal data.
PRECISION = 0.95
TREES, DEPTH, SEED = 20, 4, 7
#: More than any feature has values, so that trees may split between any two.
BINS = 256


def passes_luhn(digits: str) -> bool:
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def standard_values(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of all values in their standard form, from left to
    right and not overlapping within a kind."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        start, domain = at, DOMAIN.match(text, at + 1)
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < at:
            found.append((start, domain.end(), 0))
            done = domain.end()
        else:
            done = at + 1
        at = text.find("@", done)
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in match.group().split(".")):
            found.append((*match.span(), 1))
    for match in CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), 2))
    for match in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, match.group())) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda span: (span[0], span[2]))


def proposed_values(text: str) -> list[tuple[int, int, int, bool]]:
    """(start, end, kind, whether it is part of a longer row of numbers) of all
    spans that could be a value in any form."""
    found = []
    for match in AT.finditer(text):
        start, domain = match.start(), SPELT_DOMAIN.match(text, match.end())
        while match.start() - start < 64 and start and text[start - 1] in LOCAL:
            start -= 1
        if domain and start < match.start():
            found.append((start, domain.end(), 0, False))
    found += [(*match.span(), 1, False) for match in SPELT_IP.finditer(text)]
    for match in DIGITS.finditer(text):
        if match.end() - match.start() < 7:
            continue
        groups = [g.span() for g in GROUP.finditer(text, match.start(), match.end())]
        for i, (start, _) in enumerate(groups):
            digits = 0
            for first, end in groups[i:i + MOST_GROUPS]:
                digits += end - first - (text[first] == "(")
                part = start > match.start() or end < match.end()
                if 13 <= digits <= 19:
                    found.append((start, end, 2, part))
                if 7 <= digits <= 15:
                    found.append((start, end, 3, part))
    return found


def dialled_at_home(text: str, values: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The telephone numbers among standard values without their country codes."""
    phones = [(COUNTRY_CODE.match(text, start).end(), end, kind) for start, end, kind in values if KINDS[kind] == "phone"]
    return [(start, end, kind) for start, end, kind in phones if end - start >= 7]


def features_of(text: str, start: int, end: int, kind: int, part: bool = False) -> list[float]:
    """The numbers of ``FEATURES`` for one span.  Standard forms and others look
    alike in them: "+" and points leave no trace, and "@" counts as any mark that
    only an address has."""
    value, before, after = text[start:end], text[max(0, start - NEARBY):start], text[end:end + NEARBY]
    digits = "".join(c for c in value if "0" <= c <= "9")
    # Addresses differ too much in length and parts for these to tell them apart.
    groups = [len(g) for g in re.findall("[0-9]+", value)] if kind else [0]
    check = (True, kind == 1 and all(int(g) < 256 for g in re.findall("[0-9]{1,9}", value)), kind == 2 and passes_luhn(digits),
             True)[kind]
    joined = (before[-1:].isalnum() or before[-1:] in tuple("#$€£./-")) + (after[:1].isalnum() or after[:1] in tuple("%€/-"))
    return [float(x) for x in (
        kind, len(digits) if kind else bool(digits), len(groups), max(groups), min(groups),
        len(set(digits)) if kind else 0, check,
        len(set(value) & set("/_")) if kind else bool(ADDRESS_MARK.search(value)), bool(CUES[kind].search(before)), bool(AMOUNT.search(before[-12:] + "\n" + after[:6])),
        bool(kind and DATE_OR_TIME.search(value)), joined, part, sum(map(str.isdigit, before + after)) > NEARBY // 2)]


def plainly_other(features: list[float]) -> bool:
    """Whether a span is certainly no personal data: a date, an amount, part of
    something longer, digits that fail the kind's check, or a page that something is "at"."""
    of = dict(zip(FEATURES, features))
    if of["kind"] == KINDS.index("email"):
        return not (of["marks"] or of["digits"] or of["cue"])
    longer = of["part"] and of["kind"] == KINDS.index("phone")
    return bool(of["date"] or of["amount"] or of["joined"] or longer or not of["check"])


def proposals(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``standard`` values and ``proposed`` spans of every text.  Of
    the latter, those with a label are examples; standard values are among them."""
    def of_batches(batches):
        import pyarrow as pa

        span = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
        plain = pa.list_(pa.struct(span))
        judged = pa.list_(pa.struct([*span, ("features", pa.list_(pa.float64())), ("label", pa.float64())]))
        for batch in batches:
            standard, proposed = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                values = standard_values(text)
                taken = np.zeros(len(text) + 1, bool) if values else None
                for start, end, _ in values:
                    taken[start:end] = True
                standard.append([{"kind": kind, "start": start, "end": end} for start, end, kind in values])
                own = [{"kind": kind, "start": start, "end": end, "features": features_of(text, start, end, kind), "label": 1.0}
                       for start, end, kind in values + dialled_at_home(text, values)]
                for start, end, kind, part in proposed_values(text):
                    if taken is None or not taken[start:end].any():
                        features = features_of(text, start, end, kind, part)
                        own.append({"kind": kind, "start": start, "end": end, "features": features,
                                    "label": 0.0 if plainly_other(features) else None})
                proposed.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(standard, plain), pa.array(proposed, judged)],
                                             ["doc_id", "standard", "proposed"])

    return documents.mapInArrow(of_batches, f"doc_id bigint, standard {SPANS}, proposed {PROPOSED}")


class BoostedTrees:
    """A fitted model's trees as plain lists, to be applied inside tasks."""

    def __init__(self, model):
        self.trees = [(weight, self._node(tree._java_obj.rootNode())) for weight, tree in zip(model.treeWeights, model.trees)]

    def _node(self, node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        split = node.split()
        return split.featureIndex(), split.threshold(), self._node(node.leftChild()), self._node(node.rightChild())

    def _apply(self, node, rows: np.ndarray) -> np.ndarray:
        if isinstance(node, float):
            return np.full(len(rows), node)
        feature, threshold, left, right = node
        low, out = rows[:, feature] <= threshold, np.zeros(len(rows))
        out[low], out[~low] = self._apply(left, rows[low]), self._apply(right, rows[~low])
        return out

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Above 0 for rows that are more likely personal data than not; in whole steps."""
        return np.round(SCORE_STEPS * sum(weight * self._apply(tree, rows) for weight, tree in self.trees))


def threshold(scores: np.ndarray, examples: np.ndarray, personal: np.ndarray) -> float:
    """The lowest score from which on at least ``PRECISION`` of the examples, and
    one imagined false one, are personal data; infinite if there is none.  Each
    score comes once, with its number of examples and of personal data among them."""
    order = np.argsort(-scores)
    good = np.flatnonzero(np.cumsum(personal[order]) / (np.cumsum(examples[order]) + 1) >= PRECISION)
    return float(scores[order][good[-1]]) if len(good) else np.inf


def fitted(examples: DataFrame) -> tuple[BoostedTrees, list[float]] | None:
    """Trees and one threshold per kind from all rows with ``features``, ``label``
    and ``drawn``, a random number; None if the examples are all of one label.

    Equal examples are counted and weigh as many as they are."""
    drawn = F.xxhash64(F.col("features").cast("string"), "label", "drawn")
    counted = stored(examples.groupBy("features", "label", (F.pmod(drawn, F.lit(ASIDE)) == 0).alias("aside")).agg(
        F.count(F.lit(1)).cast("double").alias("n")))
    learnt = counted.where("not aside")
    size, labels = learnt.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    if labels < 2:
        return None
    # In a fixed order, sums and with them the trees are the same in every run.
    rows = learnt.orderBy("features", "label").coalesce(size // TASK_EXAMPLES + 1)
    model = GBTClassifier(labelCol="label", weightCol="n", maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, seed=SEED).fit(
        rows.select(array_to_vector("features").alias("features"), "label", "n"))
    trees = BoostedTrees(model)

    def judged(frames):
        for frame in frames:
            features = np.array(frame["features"].tolist(), float).reshape(-1, len(FEATURES))
            yield frame.assign(kind=features[:, 0].astype(int), score=trees.scores(features))[["kind", "score", "label", "n"]]

    by_score = counted.where("aside").mapInPandas(judged, "kind int, score double, label double, n double").groupBy(
        "kind", "score").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("personal")).toPandas()
    of_kinds = [by_score[by_score["kind"] == kind] for kind in range(len(KINDS))]
    return trees, [threshold(*(own[c].to_numpy() for c in ("score", "n", "personal"))) for own in of_kinds]


def labelled_examples(findings: DataFrame) -> DataFrame:
    """Features of labelled findings: ``text``, ``start``, ``end`` (characters),
    ``kind`` (a name of ``KINDS``) and ``is_personal`` (0 or 1)."""
    def of_rows(frames):
        for rows in frames:
            features = [features_of(r.text, r.start, r.end, KINDS.index(r.kind)) for r in rows.itertuples()]
            yield rows.assign(features=features, label=rows["is_personal"].astype(float))[["features", "label"]]

    return findings.select("text", "start", "end", "kind", "is_personal").mapInPandas(of_rows, "features array<double>, label double")


def find_personal_data(documents: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """All personal data in ``text``: ``doc_id`` and ``spans`` for each row.

    A span has ``kind``, ``start`` and ``end`` (characters, end exclusive) and
    ``standard``, whether the value has its standard form; standard values always
    count, of others those that the trees put above the threshold, best first and
    none that overlaps another span.  Spans are in order of their start, then kind.
    ``findings`` are labelled examples (see ``labelled_examples``).  Null and empty
    texts have no spans.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    found = written(proposals(with_columns_or_null(documents, doc_id="bigint", text="string")), "proposals")
    examples = labelled_examples(findings).withColumn("drawn", F.rand(SEED)) if findings is not None else found.select(
        F.explode("proposed").alias("p"), F.col("doc_id").alias("of")).where("p.label is not null").select(
        "p.features", "p.label", F.xxhash64("of", "p.start").alias("drawn"))
    model = documents.sparkSession.sparkContext.broadcast(fitted(examples))

    def of_batches(batches):
        import pyarrow as pa

        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("standard", pa.bool_())]))
        for batch in batches:
            results = []
            for standard, proposed in zip(batch.column("standard").to_pylist(), batch.column("proposed").to_pylist()):
                spans = [(s["start"], s["kind"], s["end"], True) for s in standard]
                taken = [(s["start"], s["end"]) for s in standard]
                open_spans = [p for p in proposed if p["label"] != 1]
                if model.value and open_spans:
                    trees, thresholds = model.value
                    scores = trees.scores(np.array([p["features"] for p in open_spans]))
                    for i in np.argsort(-scores, kind="stable"):
                        p = open_spans[i]
                        if scores[i] >= thresholds[p["kind"]] and all(p["end"] <= a or p["start"] >= b for a, b in taken):
                            spans.append((p["start"], p["kind"], p["end"], False))
                            taken.append((p["start"], p["end"]))
                results.append([{"kind": KINDS[kind], "start": start, "end": end, "standard": is_standard}
                                for start, kind, end, is_standard in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(results, kinds)], ["doc_id", "spans"])

    return found.mapInArrow(of_batches, "doc_id bigint, spans array<struct<kind: string, start: int, end: int, standard: boolean>>")


def redacted(text: str | Column, spans: str | Column) -> Column:
    """``text`` with each span, or several that overlap, replaced by its kind in brackets."""
    text, spans = (F.col(c) if isinstance(c, str) else c for c in (text, spans))
    done = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    cut = F.aggregate(spans, done, lambda d, s: F.when(s["start"] < d["upto"], F.struct(
        d["text"].alias("text"), F.greatest(d["upto"], s["end"]).alias("upto"))).otherwise(F.struct(F.concat(
            d["text"], F.substring(text, d["upto"] + 1, s["start"] - d["upto"]), F.lit("["), s["kind"], F.lit("]")).alias("text"),
            s["end"].alias("upto"))))
    return F.concat(cut["text"], F.substring(text, cut["upto"] + 1, F.length(text)))
