"""Secrets in texts: candidates by pattern, false positives removed by a random forest.

Everything runs as SQL functions inside the row of a document. The text is split at its candidates, which
gives each one its neighbours and lets a redacted text be put together again without a join. The trained
forest is applied as a nested `if` expression for each tree.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.components import saved
from keyfold.llm.places import sums_before

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?:eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}+(?:\.[A-Za-z0-9_-]++)?|[A-Za-z0-9+/_=-]{16,}+)"
#: Keys that their form gives away: cloud, code host, chat and payment keys, and JSON web tokens.
KEY = (r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|AIza[A-Za-z0-9_-]{35}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{60,}|glpat-[A-Za-z0-9_-]{20,}"
       r"|xox[abeoprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|npm_[A-Za-z0-9]{36}|eyJ[A-Za-z0-9_-]+\..*)$")
NAMED = r"(?i)(token|secret|passw(or)?d|pwd|api.?key|access.?key|auth|credential|private.?key)\w*\W{0,6}$"
HARMLESS = r"(?i)(?<![a-z])(example|sample|dummy|placeholder|checksum|sha\d*|md5|commit|uuid|test|mock|fixture)s?(?![a-z])"
#: Mail addresses and domains, whole or cut off: their words say nothing about a secret beside them.
ADDRESS = r"[\w.%+-]*+@[\w.-]*+|(?<![\w-])(?:[\w-]++\.)++[A-Za-z]{2,}+"
NEAR = 40
TREES, DEPTH = 12, 5


def _runs(text: Column) -> Column:
    """Number of runs of one kind of character (digits, small and capital letters, others)."""
    kinds = F.regexp_replace(text, "[0-9]++", "9")
    return F.length(F.regexp_replace(F.regexp_replace(kinds, "[a-z]++", "a"), "[A-Z]++", "A"))


def common_words(docs: DataFrame, number: int = 150) -> list[str]:
    """The `number` most frequent words of three ASCII letters or more: the dictionary of the scan."""
    words = docs.select(F.explode_outer(F.regexp_extract_all(F.lower("text"), F.lit("[a-z]{3,}"), 0)).alias("word"))
    return [r.word for r in words.groupBy("word").count().filter("word is not null").orderBy(F.desc("count"), "word").limit(number).collect()]


def find_candidates(docs: DataFrame, dictionary: list[str]) -> DataFrame:
    """`docs` with `pieces`, the text between candidates, and `candidates` with the features of each one.

    Features: length, kinds of characters in turn and share of digits, share of letters that dictionary
    words cover, whether the document's `source` looks like a test or an example, whether the words before
    name a secret, whether the words around speak of something harmless, and whether the candidate has the
    form of a known kind of key.
    """
    covered = "|".join(sorted(dictionary, key=lambda word: (-len(word), word))) or "(?!)"
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")

    def candidate(text: Column, at: Column) -> Column:
        size = F.length(text).cast("double")
        left, right = F.get("pieces", at), F.get("pieces", at + 1)
        before, after = F.right(left, F.lit(NEAR)), F.left(right, F.lit(NEAR))
        # a word that the limit may have cut is left out
        around = F.concat(
            F.when(F.length(left) > NEAR, F.regexp_replace(before, "^[A-Za-z]++", "")).otherwise(before), F.lit(" "),
            F.when(F.length(right) > NEAR, F.regexp_replace(after, "(?<![A-Za-z])[A-Za-z]++$", "")).otherwise(after),
        )
        features = [
            size, _runs(text) / size, F.length(F.regexp_replace(text, "[^0-9]", "")) / size,
            1 - F.length(F.regexp_replace(F.lower(text), covered, "")) / size,
            F.col("source_path").rlike(HARMLESS).cast("double"), before.rlike(NAMED).cast("double"),
            F.regexp_replace(around, ADDRESS, "").rlike(HARMLESS).cast("double"), text.rlike(KEY).cast("double"),
        ]
        return F.struct(text.alias("text"), F.array(*features).alias("features"))

    found = docs.withColumns({
        "pieces": F.split("text", CANDIDATE), "found": F.regexp_extract_all("text", F.lit(CANDIDATE), 0), "source_path": source,
    })
    return found.withColumn("candidates", F.transform("found", candidate)).drop("found", "source_path")


def seed_labels(candidates: DataFrame) -> DataFrame:
    """First labels for `candidates(text, features)`: a known kind of key, or a mixed string right after a secret's name."""
    mixed = F.col("text").rlike("[0-9]") & F.col("text").rlike("[A-Za-z]") & (F.col("features")[3] < 0.5)
    is_secret = (F.col("features")[6] == 0) & ((F.col("features")[7] == 1) | (F.col("features")[5] == 1) & mixed)
    return candidates.withColumn("label", is_secret.cast("double"))


def _tree(lines: list[str]) -> str:
    """The SQL of one printed tree; takes its lines off the front."""
    line = lines.pop(0).strip()
    if line.startswith("Predict"):
        return line.split(": ")[1]
    feature, limit = re.search(r"feature (\d+) <= ([^)]+)", line).groups()
    yes = _tree(lines)
    lines.pop(0)
    return f"if(c.features[{feature}] <= {limit}D, {yes}, {_tree(lines)})"


def train_forest(labelled: DataFrame) -> str:
    """The share of trees that call a finding `c` a secret, as SQL, from `labelled(features, label)`.

    If all labels are equal, that label is the answer; without any, nothing is a secret.
    """
    labelled = saved(labelled.select(array_to_vector("features").alias("features"), "label"))
    labels = [r.label for r in labelled.select("label").distinct().collect()]
    if len(labels) < 2:
        return str(float(sum(labels)))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=1).fit(labelled)
    return "(" + " + ".join(_tree(t.toDebugString.strip().splitlines()[1:]) for t in forest.trees) + f") / {TREES}D"


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, sample: int = 20_000) -> DataFrame:
    """`docs` with `pieces` and `findings`, an array of `text, start, probability, is_secret`.

    A candidate is a run of 16 or more letters, digits and `+/_=-`, or a JSON web token; `start` counts
    characters from 0. It is a secret if at least half of the forest says so, or if it has the form of a known
    kind of key and nothing harmless beside it. The forest learns from `labelled(features, label)`
    findings, or from first labels in a sample of `sample` documents (those with the smallest hashes of
    their ids). The dictionary is counted over all of `docs`. A null text has null `findings`. Repeated rows
    stay. Existing columns of the two names are replaced.
    """
    docs = docs.drop("pieces", "findings", "candidates", "source_path", "found", "starts")
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).distinct()
    some = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    dictionary = common_words(docs)
    if labelled is None:
        # an outer `inline` brings no filter on the array, which would work it out a second time
        candidates = find_candidates(some, dictionary).select(F.inline_outer("candidates"))
        labelled = seed_labels(candidates.filter("text is not null"))
    # a sample without such keys can't teach the forest about them
    forest = f"if(c.features[7] = 1D and c.features[6] = 0D, 1D, {train_forest(labelled)})"
    finding = f"named_struct('text', c.text, 'start', s, 'probability', {forest})"
    findings = f"transform(zip_with(candidates, starts, (c, s) -> {finding}), c -> named_struct('text', c.text, 'start', c.start, 'probability', c.probability, 'is_secret', c.probability >= 0.5D))"
    # the last piece has no candidate after it
    pieces = F.slice("pieces", F.lit(1), F.size("candidates"))
    sizes = F.zip_with(pieces, "candidates", lambda piece, c: F.length(piece) + F.length(c.text))
    starts = F.zip_with(pieces, sums_before(sizes), lambda piece, before: before + F.length(piece))
    found = find_candidates(docs, dictionary).withColumn("starts", starts)
    return found.withColumn("findings", F.expr(findings)).drop("candidates", "starts")


def redact_secrets(docs: DataFrame, mask: str = "<SECRET>", **options) -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; options as for `scan_secrets`."""
    shown = F.transform("findings", lambda c: F.when(c.is_secret, F.lit(mask)).otherwise(c.text))
    parts = F.zip_with("pieces", shown, lambda piece, secret: F.concat(piece, F.coalesce(secret, F.lit(""))))
    scanned = scan_secrets(docs, **options).withColumn("text", F.array_join(parts, ""))
    return scanned.select(*docs.columns)
