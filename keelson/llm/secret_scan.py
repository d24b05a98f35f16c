"""Secret scans: a random forest removes false positives from pattern matches.

A pattern finds random-looking strings. Their length, character transitions,
dictionary coverage, the document's path and the words before them decide
whether they are secrets. The forest learns from made-up credentials and from
commit hashes, checksums and ids, so what it knows does not depend on the corpus.
The trained trees become one SQL expression, so a scan is a single pass over the
documents without a join.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Names that secrets are assigned to.
NAMES = r"(?i:token|secret|passw(?:or)?d|pwd|api.?key|access.?key|private.?key|auth|credential|bearer)"
# In an address such as db://user:password@host the password needs no name.
IN_ADDRESS = r"(?<=:)(?<=://[^\s:/@]{1,30}:)"
NAMED = NAMES + rf"[^A-Za-z0-9]{{0,6}}$|{IN_ADDRESS}$"
PRIVATE_KEY = "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:[^-]|-(?!----))*+(?:-----END [A-Z ]{0,40}PRIVATE KEY-----)?"
# How private keys and the keys of well-known services begin.
KNOWN_START = r"^(?:-----BEGIN|AKIA|ASIA|AIza|gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|SG\.|eyJ)"
# Runs of at least 12 characters with a digit among the first 201, whose parts may be joined by dots. An equals sign can only end them; elsewhere it parts a name from its value.
RUN = r"(?<![A-Za-z0-9_+/@-])(?=[A-Za-z_+/.-]{0,200}+[0-9])[A-Za-z0-9_+/-][A-Za-z0-9_+/.-]{8,}[A-Za-z0-9_+/-]=*+(?<=[A-Za-z0-9_+/.=-]{12})"
# Whatever stands in quotes after a telling name.
QUOTED = "|".join(rf"(?<=[\s=:(,>]{q})(?<={NAMES}[^A-Za-z0-9]{{0,6}})(?:[^{q}\\\r\n]|\\.)++(?={q})" for q in "\"'`")
# Whatever is assigned to a telling name without quotes, but neither a call nor a word after which a sentence goes on.
ASSIGNED = (rf"(?<=[=:>\"'`]|[=:>][ \t]{{1,3}})(?<={NAMES}[^A-Za-z0-9]{{0,6}})(?![A-Za-z_.]+[(\[]|[A-Za-z]+[.,]?[ \t]+[A-Za-z])"
            r"[^\s\"'`&<>=:,;()\[\]{}\\][^\s\"'`&<>]*(?<![.,:;)\]}\\])")
# None of them starts inside a word, which is quick to see.
CANDIDATE = f"(?<![A-Za-z0-9])(?:{PRIVATE_KEY}|{IN_ADDRESS}[^\\s/@]++(?=@)|{QUOTED}|{ASSIGNED}|{RUN})"
# Words that often occur in harmless identifiers and placeholders.
DICTIONARY = ("password passwd secret token credential private access auth null none true false string required optional about account article build cache class config content count data date default document download error example "
              "file group home html http https image index item json label language link list local message model name number "
              "order page path post product public query release report request result section server service session source "
              "state string style system table test text time title type update upload user value version view your").split()
SAMPLE_PATH = r"(?i)(^|[/_.-])(tests?|examples?|samples?|docs?|fixtures?|mocks?)([/_.-]|$)"
FEATURES = ["length", "transitions", "digits", "capitals", "variety", "dictionary", "named", "assigned", "known_start", "sample_path"]
# A candidate and at least 40 characters before it, or all there are; a character can take two places.
OCCURRENCE = rf"(?=({CANDIDATE}))(?<=(\A[\s\S]{{0,40}}|[\s\S]{{40,80}}))\1"


def candidates(text: Column) -> Column:
    """Every pattern match of a text with the characters before it."""
    secrets, before = (F.regexp_extract_all(text, F.lit(OCCURRENCE), F.lit(group)) for group in (1, 2))
    return F.zip_with(secrets, before, lambda secret, before: F.struct(secret.alias("secret"), before.alias("before")))


def features(secret: Column, before: Column, path: Column) -> Column:
    """What the forest sees of a candidate, as a struct of doubles."""
    length = F.length(secret).cast("double")

    def share(pattern: str) -> Column:
        return F.regexp_count(secret, F.lit(pattern)) / length

    values = {
        "length": length,
        "transitions": share("(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "variety": F.size(F.array_distinct(F.split(secret, ""))) / length,
        "dictionary": 1 - F.length(F.regexp_replace(F.lower(secret), "|".join([*DICTIONARY, "[ _.-]"]), "")) / length,
        "named": before.rlike(NAMED).cast("double"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
        "known_start": secret.rlike(KNOWN_START).cast("double"),
        "sample_path": F.coalesce(path.rlike(SAMPLE_PATH).cast("double"), F.lit(0.0)),
    }
    return F.struct(*(F.coalesce(values[name].cast("double"), F.lit(0.0)).alias(name) for name in FEATURES))


def presumed_secret(values: Column) -> Column:
    """Whether features speak for a secret: it has a telling name or start and is neither very short nor made of ordinary words."""
    return ((values["named"] == 1) | (values["known_start"] == 1)) & (values["length"] >= 4) & (values["dictionary"] < 1)


def made_up_findings(spark: SparkSession, copies: int = 6) -> DataFrame:
    """Findings ``secret, before, path, is_secret`` to train on, labelled by how they were made.

    Credentials stand after a telling name, in an address or in the form of a
    well-known service. False positives are hashes, checksums, ids, numbers and
    file names in ordinary surroundings, and names that are given ordinary
    words. A plain word as a password counts as a placeholder in tests and
    samples. There are some thousand rows, whatever the corpus.
    """
    digest = F.sha2(F.concat_ws(":", "copy", "line", "path"), 512)
    mixed = F.translate(F.base64(F.unhex(digest)), "+/=", "")
    digits, letters = F.translate(digest, "abcdef", "012345"), F.translate(digest, "0123456789", "ghijklmnop")
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    word = F.substring(letters, 1, 8)
    hashes = [F.substring(digest, 1, 32), F.substring(digest, 1, 40), F.substring(digest, 1, 64), uuid]
    passwords = [F.substring(mixed, 1, n) for n in (8, 12, 24, 40)] + [F.substring(digits, 1, 8), F.concat(F.substring(mixed, 1, 5), F.lit("$!"), F.substring(mixed, 6, 4))]
    token = F.concat(F.lit("eyJ"), F.substring(mixed, 1, 20), F.lit("."), F.substring(mixed, 21, 30), F.lit("."), F.substring(mixed, 40, 40))
    service_keys = [F.concat(F.lit(start), F.substring(mixed, 1, n)) for start, n in (("ghp_", 36), ("sk_live_", 24), ("xoxb-", 40), ("AIza", 35), ("SG.", 60))]
    service_keys += [token, F.concat(F.lit("AKIA"), F.upper(F.substring(mixed, 1, 16))),
                     F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), F.base64(F.unhex(digest)), F.lit("\n-----END PRIVATE KEY-----"))]
    harmless = [*hashes, F.substring(digest, 1, 12), F.substring(digits, 1, 16), F.concat(F.lit("sha512-"), F.base64(F.unhex(digest))), F.base64(F.unhex(F.substring(digest, 1, 64))),
                F.concat(F.lit("page_view_"), F.substring(digits, 1, 6), F.lit("_item")), F.concat(F.lit("2.14.0-"), F.substring(digest, 1, 8)),
                F.concat(word, F.lit("/2024/"), F.substring(letters, 9, 6), F.lit(".html"))]

    names = ["token", "secret", "password", "pwd", "api_key", "access-key", "private_key", "auth", "credential"]
    given = [name + form for name in names for form in (' = "<>"', "='<>'", ": <>", "=<>", '": "<>"')]
    plain = ["<>", "see <> for more", "commit <>", "sha256:<>", 'integrity="<>"', "checksum = <>", "id: <>", 'revision = "<>"', "request=<>", "moved to (<>)"]

    def lines(frames: list[str], values: list[Column], is_secret: Column) -> DataFrame:
        rows = spark.range(copies).select(F.col("id").alias("copy"), F.explode(F.array(*map(F.lit, frames))).alias("line"))
        rows = rows.select("copy", "line", F.explode(F.array(F.lit("src/app.py"), F.lit("docs/examples/app.py"))).alias("path"))
        rows = rows.select("line", "path", F.explode(F.array(*values)).alias("value"))
        return rows.select(F.replace("line", F.lit("<>"), "value").alias("text"), "value", "path", is_secret.alias("is_secret"))

    yes, no = F.lit(True), F.lit(False)
    made = [lines(given, [*hashes, *passwords], yes), lines(given, [word], ~F.col("path").rlike(SAMPLE_PATH)), lines(["Authorization: Bearer <>", "the token <>"], [*hashes, *passwords, token], yes),
            lines(["db://app:<>@host/main"], [*passwords, word], yes), lines(plain, service_keys, yes), lines(plain, harmless, no),
            lines(given[::4], [F.lit(w) for w in DICTIONARY[::4]] + [F.lit("your_password_here")], no)]
    return reduce(DataFrame.unionByName, made).select(F.explode(candidates(F.col("text"))).alias("c"), "value", "path", "is_secret").where("c.secret = value").select("c.*", "path", "is_secret")


def train(findings: DataFrame, trees: int = 15, depth: int = 8) -> RandomForestClassificationModel | None:
    """Train on labelled findings ``secret, before, path, is_secret``, made up or reviewed; None unless both labels occur.

    Findings without a label are left out.
    """
    rows = findings.select(F.col("is_secret").cast("double").alias("label"), features(F.col("secret"), F.col("before"), F.col("path")).alias("f")).select("label", "f.*").where("label is not null").persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return None
        return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    finally:
        rows.unpersist()


def forest_score(model: RandomForestClassificationModel, values: Column) -> Column:
    """Share of the trees that take a candidate for a secret, as a SQL expression."""
    def vote(node) -> Column:
        if node.numDescendants() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(values[FEATURES[split.featureIndex()]] <= F.lit(split.threshold()), vote(node.leftChild())).otherwise(vote(node.rightChild()))

    votes = [vote(tree._call_java("rootNode")) for tree in model.trees]
    return sum(votes[1:], votes[0]) / len(votes)


def scan(docs: DataFrame, model: RandomForestClassificationModel | None, least_score: float = 0.5, text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Add ``secrets``, an array of ``secret, score`` with every distinct secret of the whole text.

    A string is judged wherever it stands, and its highest score counts.
    Null and empty texts have none. Without a model :func:`presumed_secret` decides. All other columns stay; one called ``secrets`` is replaced.
    """
    text, path = F.col(text_col).cast("string"), F.col(path_col).cast("string")
    described = F.transform(candidates(text), lambda c: F.struct(c["secret"].alias("secret"), features(c["secret"], c["before"], path).alias("f")))
    scored = F.transform(described, lambda c: F.struct(c["secret"].alias("secret"), (forest_score(model, c["f"]) if model else presumed_secret(c["f"]).cast("double")).alias("score")))
    in_order = F.array_sort(F.filter(scored, lambda c: c["score"] >= least_score))
    # The last of equal strings has the highest score. The array around the findings lets them be computed once.
    found = F.transform(F.array(in_order), lambda all_: F.filter(all_, lambda c, k: F.coalesce(F.get(all_, k + 1)["secret"] != c["secret"], F.lit(True))))[0]
    return docs.withColumn("secrets", F.coalesce(found, F.array().cast("array<struct<secret:string,score:double>>")))


def redact(scanned: DataFrame, mask: str = "[secret]", text_col: str = "text") -> DataFrame:
    """Replace every secret that a scan found in the text by ``mask`` and drop ``secrets``.

    Short secrets and plain words are replaced where they stand alone, not inside other words.
    """
    longest_first = F.reverse(F.array_sort(F.transform("secrets", lambda s: F.struct(F.length(s["secret"]).alias("n"), s["secret"].alias("secret")))))

    def hide(text: Column, s: Column) -> Column:
        quoted = F.replace(s["secret"], F.lit("\\E"), F.lit("\\E\\\\E\\Q"))
        alone = F.concat(F.lit("(?<![A-Za-z0-9])\\Q"), quoted, F.lit("\\E(?![A-Za-z0-9])"))
        return F.when((s["n"] >= 12) & s["secret"].rlike("[0-9]"), F.replace(text, s["secret"], F.lit(mask))).otherwise(
            F.regexp_replace(text, alone, F.lit(re.sub(r"([\\$])", r"\\\1", mask))))

    return scanned.withColumn(text_col, F.aggregate(longest_first, F.col(text_col).cast("string"), hide)).drop("secrets")
