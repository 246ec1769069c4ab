"""Secrets in texts: known key formats, private keys, authorization headers, and other findings by a random forest.

Candidates are token-like strings and whatever is assigned to a name that secrets have.
The forest sees a finding's length, changes between kinds of characters, the share that dictionary
words cover, its path and the words around it. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.quality_rules import STOP_WORDS, WORD
from tidewater.llm.workspace import Workspace

JOINED = r"eyJ[\w-]{8,}\.[\w-]+\.[\w-]*|SG\.[\w-]{16,}\.[\w-]{16,}"  # formats with full stops
CANDIDATE = rf"{JOINED}|[A-Za-z0-9+/_=-]{{16,}}"
FORMATS = rf"{JOINED}|(?:AKIA|ASIA)[0-9A-Z]{{16}}|gh[pousr]_\w{{30,}}|github_pat_\w{{30,}}|glpat-[\w-]{{20,}}|xox[abeprs]-[\w-]{{10,}}|AIza[\w-]{{35}}|[sr]k_(?:live|test)_\w{{16,}}|sk-[\w-]{{20,}}|npm_\w{{36}}"
KEY_BODY = r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----((?:\s+[\w-]+: [^\r\n]*)*(?:\s+[A-Za-z0-9+/=]{40,})*(?:\s+[A-Za-z0-9+/=]+(?=\s+-----END))?)"
MOST_LABELLED = 50_000
BROADCAST_BYTES = 64 << 20
REDACTED = "[SECRET]"
SHORT = 16  # characters; shorter secrets are only replaced where they stand by themselves
# Names that secrets are assigned to, and words that mark examples.
SECRET_NAMES = "token|secret|passw|pwd|api_?key|access_?key|private_?key|credential"
DICTIONARY = "example sample test demo dummy change version public default user name data file path image index release build http html json true false null".split()
HEADER = r"authorization[\"']?\s*[:=]\s*[\"']?(?:bearer|basic|token)\s+|\bbearer\s+(?=\S{16})"
ASSIGNED = rf"(?i)(?:{HEADER}|(?:{SECRET_NAMES})\w*[\"'\]]*\s*[:=]+>?\s*)[\"'(]*([^\s\"':=(][^\s\"']*?)[\"',;)]*$"
FEATURES = ["length", "changes", "digits", "covered", "distinct", "assigned", "test_path", "path_depth", "near"]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """A row for each candidate: ``id``, ``path``, ``word`` (its place), ``own`` and ``around`` (the words), ``candidate`` and ``certain``.

    ``certain`` tells that its format, a private key around it or a header before it shows a secret.
    """
    text = F.col(text_col).cast("string")

    def hit(words: Column, w: Column, i: Column) -> Column:
        before = F.concat_ws(" ", *(F.get(words, i + k) for k in (-3, -2, -1)), w)
        around = F.array_compact(F.array(*(F.get(words, i + k) for k in (-3, -2, -1, 1, 2))))
        in_key = F.array_contains("key_words", w)
        found = F.struct(i.alias("word"), w.alias("own"), around.alias("around"), before.alias("before"), in_key.alias("in_key"))
        return F.when(in_key | (F.length(w) >= 16) & F.rlike(w, F.lit(CANDIDATE)) | F.col("named") & F.rlike(before, F.lit(ASSIGNED)), found)

    named = F.rlike(text, F.lit(rf"(?i)(?:{SECRET_NAMES})\w*[\"'\]]*\s*[:=]|{HEADER}"))
    bodies = F.when(F.contains(text, F.lit("PRIVATE KEY-----")), F.regexp_extract_all(text, F.lit(KEY_BODY), F.lit(1)))
    key_words = F.regexp_extract_all(F.concat_ws(" ", bodies), F.lit(WORD), F.lit(0))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    hits = F.flatten(F.transform(F.array(words), lambda ws: F.filter(F.transform(ws, lambda w, i: hit(ws, w, i)), lambda x: x.isNotNull())))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), text.alias(text_col), named.alias("named"))
    rows = rows.where(F.col("named") | F.rlike(text, F.lit(CANDIDATE))).withColumn("key_words", key_words)
    value = F.when(F.col("hit.in_key"), F.col("hit.own")).otherwise(F.regexp_extract("hit.before", ASSIGNED, 1))
    parts = F.filter(F.regexp_extract_all("hit.own", F.lit(CANDIDATE), F.lit(0)), lambda x: ~F.contains(F.col("value"), x))
    values = F.when((F.col("value") != "") & ~F.lower("value").isin(*DICTIONARY, *STOP_WORDS), F.array("value")).otherwise(F.array().cast("array<string>"))
    found = rows.select("id", "path", F.explode(hits).alias("hit")).withColumn("value", value).withColumn("candidate", F.explode(F.concat(values, parts)))
    header = F.rlike("hit.before", F.lit(rf"(?i)(?:{HEADER})\S+$")) & (F.col("candidate") == F.col("value"))
    certain = F.col("hit.in_key") | header | F.rlike("candidate", F.lit(rf"(?<![A-Za-z0-9])(?:{FORMATS})"))
    return found.select("id", "path", "hit.word", "hit.own", "hit.around", "candidate", certain.alias("certain"))


def add_features(findings: DataFrame) -> DataFrame:
    c, size = F.col("candidate"), F.length("candidate")
    words = "|".join(sorted({w for w in (*DICTIONARY, *STOP_WORDS) if len(w) > 3}, key=lambda w: (-len(w), w)))
    before = F.lower(F.concat_ws(" ", "around", "own"))
    return findings.withColumns(
        {
            "length": size.cast("double"),
            "changes": F.regexp_count(c, F.lit("[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])")) / size,
            "digits": F.regexp_count(c, F.lit("[0-9]")) / size,
            "covered": 1 - F.length(F.regexp_replace(F.lower(c), words, "")) / size,
            "distinct": F.size(F.array_distinct(F.split(c, ""))) / size,
            "assigned": F.rlike(before, F.lit("[=:]")).cast("double"),
            "test_path": F.rlike(F.lower("path"), F.lit("test|example|sample|doc|fixture")).cast("double"),
            "path_depth": F.size(F.split("path", "/")).cast("double"),
            "near_words": F.regexp_extract_all(before, F.lit(r"\p{L}{2,}"), F.lit(0)),
        }
    )


def label_clear_findings(findings: DataFrame) -> DataFrame:
    """Add ``label``: 1 for certain secrets and varied strings assigned to a name that secrets have, 0 for
    numbers, words and other plain strings without such a name, and null for what is unclear."""
    named = F.rlike(F.lower(F.concat_ws(" ", "around", "own")), F.lit(rf"({SECRET_NAMES})\w*[\"']?\s*[=:]"))
    mixed = (F.col("digits") > 0) & (F.col("digits") < 1) | (F.col("changes") >= 0.2) & (F.col("digits") < 1)
    varied = mixed & (F.col("covered") < 0.5)
    return findings.withColumn("label", F.when(F.col("certain") | named & varied, 1.0).when(~named & ~varied, 0.0))


def train_forest(labelled: DataFrame) -> PipelineModel | float:
    """A forest from findings with features and ``label``; the label itself if there is only one."""
    total, positive = labelled.agg(F.count("*"), F.sum("label")).first()
    if not positive or positive == total:
        return float(bool(positive))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=20, maxDepth=8, seed=1)
    near = HashingTF(numFeatures=128, binary=True, inputCol="near_words", outputCol="near")
    fitted = Pipeline(stages=[near, VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)
    return fitted.copy()  # without its training summary, which holds the session and so can't always be sent to tasks


def scan_documents(
    docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source", labelled: DataFrame | None = None
) -> DataFrame:
    """The findings in ``docs``: ``id``, ``path``, ``word``, ``candidate``, ``probability``, ``secret``.

    ``labelled`` has findings with features and labels; without it, the clear findings are labelled
    by rules and the forest decides on all but the certain secrets.
    About MOST_LABELLED of them, picked by hash, train the forest. Texts that are null or hold no
    candidate have no row; a string found twice has two.
    """
    findings = work.save(add_features(find_candidates(docs, id_col, text_col, path_col)), "findings")
    known = labelled if labelled is not None else label_clear_findings(findings).where("label is not null")
    share = min(1.0, MOST_LABELLED / max(1, known.count()))
    model = train_forest(known.where(F.pmod(F.xxhash64("candidate", "word"), F.lit(10**6)) < int(share * 10**6)))
    if isinstance(model, float):
        scored = findings.withColumn("probability", F.lit(model))
    else:
        scored = model.transform(findings).drop("probability_").withColumn("probability", vector_to_array("probability")[1])
    scored = scored.withColumn("probability", F.when(F.col("certain"), 1.0).otherwise(F.col("probability")))
    return scored.select("id", "path", "word", "candidate", "probability", (F.col("probability") >= 0.5).alias("secret"))


def report_secrets(docs: DataFrame, work: Workspace, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """The findings without their text: its length and SHA-256 digest stand for it."""
    found = scan_documents(docs, work, id_col, **columns)
    return found.select(
        F.col("id").alias(id_col), "path", "word", F.length("candidate").alias("length"), F.sha2("candidate", 256).alias("digest"), "probability", "secret"
    )


def redact_documents(docs: DataFrame, work: Workspace, id_col: str = "doc_id", text_col: str = "text", **columns: str) -> DataFrame:
    """All rows of ``docs``, with REDACTED in place of each secret in the text."""
    found = scan_documents(docs, work, id_col, text_col, **columns).where("secret")
    longest_first = F.transform(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate")), False), lambda x: x["candidate"])
    secrets = work.save(found.groupBy(F.col("id").alias(id_col)).agg(longest_first.alias("_found")), "secrets")
    size = F.aggregate("_found", F.lit(64).cast("long"), lambda n, s: n + F.octet_length(s) + 16)
    few = (secrets.agg(F.sum(size)).first()[0] or 0) <= BROADCAST_BYTES

    def without(t: Column, s: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
        return F.when(F.length(s) < SHORT, F.regexp_replace(t, alone, F.lit(REDACTED))).otherwise(F.replace(t, s, F.lit(REDACTED)))

    text = F.aggregate(F.coalesce("_found", F.array().cast("array<string>")), F.col(text_col).cast("string"), without)
    joined = docs.join(F.broadcast(secrets) if few else secrets, id_col, "left")
    return joined.select(*(text.alias(c) if c == text_col else F.col(c) for c in docs.columns))
