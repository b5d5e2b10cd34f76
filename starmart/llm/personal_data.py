r"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Fixed patterns with checks find what is certain. Beyond these, generous generators propose further
spans, which may overlap, and boosted trees judge each by its format and by the words before it.
The trees are fitted on generated examples of personal data and of look-alikes (orders, versions,
serial numbers); the threshold of each kind is set so that it keeps out 99.5% of the look-alikes
that the trees were not fitted on.

Everything runs as Spark expressions: a fitted tree becomes nested conditions. Positions
come from the lengths of matches and of the pieces between them, in code points, end exclusive.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# A look-behind lets a match begin only where a run of its first characters does, or where the last match ended.
# It changes no match, but keeps long runs of such characters from being tried at every character.
CERTAIN = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
POSSIBLE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{1,63}){1,6}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\))[0-9]{1,3}){3}(?![0-9])"
    r"|(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9.+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: Every run of 7 to 15 digits with usual separators, as far as it goes: numbers are grouped differently in each country.
ANY_PHONE = r"(?<![0-9+])[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,14}(?![0-9])"
#: Runs of digits that are dates, decimal numbers or addresses of machines in any context.
NO_PHONE = (
    r"^(?:19|20)[0-9]{2}[./-][0-9]{1,2}[./-][0-9]{1,2}(?:$|\x20)|^[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}(?:$|\x20)"
    r"|^(?:0|[1-9][0-9]*)\.[0-9]+$|^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$"
)

#: What every span of a kind holds. Few texts do, and looking for it is much cheaper than the patterns above.
HOLDS = {
    "email": r"[@(\[](?:(?<=@)|at[)\]])",
    "ip": r"[0-9:](?:(?<=[0-9])[\[(]?\.[\])]?[0-9]|(?<=:)[0-9A-Fa-f]{0,4}:)",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"[0-9](?:[\x20()./-]*+[0-9]){6}",
}

#: Characters before a candidate in which its context is looked for.
CONTEXT = 24
#: Array elements that a running total appends to one array.
BLOCK = 200


def running(values: Column, zero: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Every running total of an array, in blocks, so that long arrays are not copied once for each element."""
    none = F.array().cast("array<int>")

    def state(total: Column, all_of: Column) -> Column:
        return F.struct(total.alias("total"), all_of.alias("all"))

    def within(block: Column, total: Column) -> Column:
        return F.aggregate(
            block, state(total, none), lambda s, v: state(step(s["total"], v), F.concat(s["all"], F.array(step(s["total"], v))))
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(values) / BLOCK).cast("int")), lambda b: F.slice(values, b * BLOCK + 1, BLOCK)
    )
    done = F.aggregate(
        blocks,
        state(zero, F.array().cast("array<array<int>>")),
        lambda s, block: F.transform(
            F.array(within(block, s["total"])), lambda w: state(w["total"], F.concat(s["all"], F.array(w["all"])))
        )[0],
    )
    return F.flatten(done["all"])


def matches(text: Column, pattern: str, searched: Column) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, match, before); none in texts not ``searched``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    steps = F.zip_with(found, F.slice(pieces, 1, F.size(found)), lambda m, p: F.length(m) + F.length(p))
    ends = running(steps, F.lit(0), lambda total, n: total + n)

    def span(row: Column) -> Column:
        match, end, piece = row["0"], row["1"], row["2"]
        return F.struct(
            (end - F.length(match)).alias("start"),
            end.alias("end"),
            match.alias("match"),
            F.lower(F.substring(piece, -CONTEXT, CONTEXT)).alias("before"),
        )

    # Zipped first: a lambda would evaluate an array that it refers to again for every element.
    rows = F.arrays_zip(found, ends, F.slice(pieces, 1, F.size(found)))
    nothing = F.array().cast("array<struct<start:int,end:int,match:string,before:string>>")
    return F.when(searched & F.regexp_like(text, F.lit(pattern)), F.transform(rows, span)).otherwise(nothing)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    return F.call_function("luhn_check", digits)


def _passes(kind: str, match: Column) -> Column:
    """The check that a match of a fixed pattern must pass."""
    if kind == "ip":
        parts = F.transform(F.split(match, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda part: (F.length(part) <= 3) & (F.substring(part, 1, 3).cast("int") <= 255))
    size = F.length(_digits(match))
    if kind == "card":
        return size.between(16, 19) & luhn(_digits(match))
    return size.between(8, 15) if kind == "phone" else F.lit(True)


def _checked(kind: str) -> Callable[[Column], Column]:
    return lambda m: _passes(kind, m["match"])


def _features(kind: str, match: Column, before: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    digits = _digits(match)
    named = {
        "email": r"mail|contact|write|reach|adres|correo|courriel",
        "ip": r"\bip\b|address|host|server|login|client",
        "card": r"card|visa|master|credit|karte|tarjeta|carte",
        "phone": r"phone|call|tel|mobile|fax|contact|ruf|llam|appel",
    }[kind]
    valid = _passes(kind, match)
    if kind == "ip":
        valid = F.when(match.contains(":"), True).otherwise(_passes(kind, F.regexp_replace(match, r"[\[\]()]", "")))
    other = r"order|invoice|isbn|version|release|serial|item|part|ref|ticket|section|build|no\."
    is_other = F.regexp_like(before, F.lit(other))
    if kind == "phone":
        is_other |= F.regexp_like(match, F.lit(NO_PHONE))
    return [
        c.cast("double")
        for c in (
            F.length(match),
            F.length(digits),
            F.length(F.regexp_replace(match, r"[^\x20().-]", "")),
            luhn(digits),
            F.regexp_like(match, F.lit(r"[+(@]")),
            valid,
            F.regexp_like(before, F.lit(named)),
            is_other,
            F.regexp_like(match, F.lit(r"^\(?0")),
        )
    ]


#: Per kind, formats of personal data and of look-alikes. N stands for a digit, C for one that makes the digits pass the
#: card checksum. What stands before a bar is the context, for look-alikes that no context makes personal. The words are made up.
EXAMPLES = {
    "email": (["ann.NN@mail.example.com", "bob (at) example (dot) org", "x.y[at]example.com"], ["vN@N.N", "N @ N.NN", "N@N.N"]),
    "ip": (["NN.NN.NN.NN", "1NN.1NN.NN.N", "1N.NN.1NN.1NN", "1N[.]NN[.]1NN[.]N", "20NN:dbN::N", "feNN::NNN:NNff:feNN:NNNN", "20NN:dbN:N:N:N:N:N:NN"], ["9NN.NN.NN.NN", "N.N.N.N", "3NN.4NN.N.N", "N::N", "NN:NN:NN:NN:NN:NN:NN:NN"]),
    "card": (["NNNNNNNNNNNNNNNC", "NNNN NNNN NNNN NNNC", "NNNN-NNNN-NNNN-NNNC"], ["NNNNNNNNNNNNNNNN", "NNNN NNNN NNNN NNNN", "NNNN-NNNN-NNNN-NNNN"]),
    "phone": (
        ["(NNN) NNN-NNNN", "+N (NNN) NNN-NNNN", "NNN-NNN-NNNN", "+NN NNN NNN NNNN", "0NN NNNNNNNN", "0NNN NNNNNNN", "0NNN/NNNNNN", "0N NN NN NN NN"]
        + ["0N.NN.NN.NN.NN", "NNN NNN NNN", "0NN NNNN NNNN", "NNNNNNNNNN", "0NNNNNNNNNN", "NNN-NNNN", "(0NN) NNNNNNN"],
        ["NNN NNN NNNN", "NNN.NNN.NNNN", "NNN-NNN-NNNN", "NNNNNNN", "NNNNNNNNNN", "0NNNNNNNNN", "0NN NNNNNNNN", "0N NN NN NN NN", "NNN NNN NNN", "NNN-NNNN"]
        + [f"{before}|{form}" for before in ("call ", "tel. ") for form in ("20NN-0N-1N", "1N.0N.20NN", "N.NNNNNNNN", "1NN.1NN.NN.NN")],
    ),
}
BEFORE = {
    "email": ["mail ", "contact: ", "write to ", "and ", ""],
    "ip": ["ip ", "from host ", "login from ", "and ", ""],
    "card": ["card ", "visa: ", "credit card ", "and ", ""],
    "phone": ["phone: ", "call ", "tel. ", "and ", ""],
}
BEFORE_OTHERS = ["order ", "invoice no. ", "version ", "serial ", "part ", "ref "]


def _examples(spark: SparkSession, kind: str, size: int = 2400) -> DataFrame:
    """Generated candidates with ``label`` 1 for personal data and 0 for look-alikes; half are ``held_out`` of the fit."""
    good, bad = EXAMPLES[kind]

    def drawn(options: list[str], seed: int) -> Column:
        return F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(len(options))) + 1).cast("int"))

    label = (F.col("id") % 2).cast("double")
    form = F.when(label == 1, drawn(good, 1)).otherwise(drawn(bad, 2))
    before = F.when(label == 1, drawn(BEFORE[kind], 3)).otherwise(drawn(BEFORE_OTHERS + ["and "], 4))
    before = F.when(form.contains("|"), F.substring_index(form, "|", 1)).otherwise(before)
    form = F.substring_index(form, "|", -1)
    letters = F.transform(F.split("form", ""), lambda c, i: F.when(c == "N", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c))
    text = F.col("filled")
    check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: luhn(F.concat(_digits(text), d.cast("string"))))[0]
    rows = spark.range(0, size, 1, 2).select("id", label.alias("label"), form.alias("form"), before.alias("before"))
    held_out = F.col("id") >= size // 2
    rows = rows.withColumn("filled", F.array_join(letters, ""))
    match = F.when(text.endswith("C"), F.concat(F.regexp_replace(text, "C$", ""), check.cast("string"))).otherwise(text)
    return rows.select("label", held_out.alias("held_out"), match.alias("match"), "before")


def fit_trees(spark: SparkSession, trees: int = 10, depth: int = 4) -> Callable[[str, Column], Column]:
    """Boosted trees over the examples of all kinds; gives a function of a kind and its candidates that keeps the selected ones."""
    tables = []
    for k, kind in enumerate(KINDS):
        features = [F.lit(float(k)), *_features(kind, F.col("match"), F.col("before"))]
        tables.append(_examples(spark, kind).select("label", "held_out", *(f.alias(f"f{i}") for i, f in enumerate(features))))
    names = [c for c in tables[0].columns if c not in ("label", "held_out")]
    table = VectorAssembler(inputCols=names, outputCol="features").transform(reduce(DataFrame.unionAll, tables)).coalesce(2).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=5).fit(table.where("NOT held_out"))

    def condition(node, values: list[Column]) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        left, right = (condition(child, values) for child in (node.leftChild(), node.rightChild()))
        return F.when(values[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)

    roots = [tree._java_obj.rootNode() for tree in model.trees]

    def margin(values: list[Column]) -> Column:
        return reduce(Column.__add__, (condition(r, values) * float(w) for r, w in zip(roots, model.treeWeights, strict=True)))

    others = table.where("label = 0 AND held_out").groupBy("f0").agg(F.percentile(margin([F.col(n) for n in names]), F.lit(0.995)))
    thresholds = {KINDS[int(k)]: max(0.0, highest) for k, highest in others.collect()}
    table.unpersist()

    def selected(kind: str, candidates: Column) -> Column:
        number = F.lit(float(KINDS.index(kind)))

        def judged(m: Column) -> Column:
            return F.struct(m["start"].alias("start"), m["end"].alias("end"), F.array(number, *_features(kind, m["match"], m["before"])).alias("features"))

        # Every tree looks at the features many times, so they are computed first.
        return F.filter(F.transform(candidates, judged), lambda m: margin([m["features"][i] for i in range(len(names))]) > thresholds[kind])

    return selected


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with two further columns, ``certain`` and ``spans``: arrays of (kind, start, end).

    ``kind`` is the position in ``KINDS``. ``certain`` holds what the fixed patterns find and
    ``spans`` these and what the trees add, each once, ordered by kind and start. Null and empty
    texts have none. Columns that already have these names are replaced.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    selected = fit_trees(docs.sparkSession)
    holds = f"holds_{uuid.uuid4().hex}"
    docs = docs.withColumn(holds, F.struct(*(F.regexp_like(body, F.lit(HOLDS[kind])).alias(kind) for kind in KINDS)))

    def spans(found: Column, kind: int) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    certain, added = [], []
    for k, kind in enumerate(KINDS):
        searched = F.col(holds)[kind]
        certain.append(spans(F.filter(matches(body, CERTAIN[kind], searched), _checked(kind)), k))
        possible = matches(body, POSSIBLE[kind], searched)
        if kind == "phone":
            possible = F.concat(possible, matches(body, ANY_PHONE, searched))
        added.append(spans(selected(kind, possible), k))
    found = docs.withColumn("certain", F.concat(*certain))
    return found.withColumn("spans", F.array_sort(F.array_union("certain", F.concat(*added)))).drop(holds)


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans, the first one's kind."""
    spans = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    until = running(F.transform(spans, lambda s: s["end"]), F.lit(0), F.greatest)
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def piece(row: Column) -> Column:
        span, before = row["0"], row["1"]  # after the last span comes a row without one
        kept = F.substring(text, before + 1, F.greatest(F.coalesce(span["start"], F.length(text)) - before, F.lit(0)))
        return F.concat(kept, F.when(span["start"] >= before, F.get(names, span["kind"])).otherwise(""))

    return F.array_join(F.transform(F.arrays_zip(spans, F.concat(F.array(F.lit(0)), until)), piece), "")


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest and the positions of personal data in every row of the ``documents`` table."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).drop("text")
    kinds = F.col("certain.kind")
    counts = ((F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}") for k, kind in enumerate(KINDS))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
