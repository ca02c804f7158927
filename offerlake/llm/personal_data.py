"""Finding personal data and credentials in texts by weak supervision.

Four kinds have exact forms: e-mail addresses, IPv4 addresses, payment cards and
international phone numbers. Beyond these, tokens that look like identifiers
are candidates on which several labelers vote: forms of known credentials, gazetteers of
prefixes, and the words before the token. Expectation-maximisation estimates how
reliable each labeler is, and its probabilities train the classifier that decides.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.common import row_fingerprint, saved

#: A token may end a sentence, but a dot before a word character belongs to it.
_TOKEN_END = r"(?![\w@]|\.\w)"
_TOKEN = r"(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{12,}+"
#: Parts joined by dots, as in signed tokens; one of them is at least as long as a token without dots.
_DOTTED_TOKEN = (
    r"(?=[A-Za-z_.-]*+[0-9])(?=[0-9_.-]*+[A-Za-z])(?=(?:[A-Za-z0-9_-]{1,11}+\.)*+[A-Za-z0-9_-]{12})"
    r"[A-Za-z0-9_-]++(?:\.[A-Za-z0-9_-]++)++(?![/+])"
)

#: Possessive quantifiers and look-behinds match what plain ones would, in time linear in the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?+[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": rf"(?<![\w.@/+-])(?:{_TOKEN}|{_DOTTED_TOKEN}){_TOKEN_END}",
}
KINDS = list(PATTERNS)
BASE_KINDS = KINDS[:4]
CONTEXT = 32

#: Prefixes of issued credentials.
CREDENTIAL_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "sk-", "sk_live_", "xoxb-", "xoxp-", "eyJ")
#: Words that announce a credential, and words that announce a public identifier.
SECRET_WORDS = ("password", "passwd", "pwd", "token", "secret", "api key", "apikey", "access key", "credential", "login", "pin")
PUBLIC_WORDS = ("isbn", "issn", "doi", "commit", "sha", "md5", "checksum", "version", "build", "model", "part", "rfc", "iso")


def _word_before(words: tuple[str, ...]) -> Column:
    return F.lower("before").rlike(rf"(?:^|[^a-z])(?:{'|'.join(words)})s?[^a-z0-9]{{0,6}}$")


def _votes() -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 private, 0 public, null undecided."""
    token = F.col("match")
    known_prefix = token.rlike(f"^(?:{'|'.join(CREDENTIAL_PREFIXES)})")
    hexadecimal = token.rlike("^(?:[0-9a-f]{16,}|[0-9A-F]{16,})$")
    mixed = F.regexp_count(token, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"))
    return {
        "form": F.when(hexadecimal | token.rlike("^[A-Z0-9]{20}$"), 1).when(token.rlike("^[A-Za-z]+[-_/][0-9]+$"), 0),
        "gazetteer": F.when(known_prefix, 1).when(F.lower(token).rlike("^(?:utf|iso|http|www|covid|version)"), 0),
        "context": F.when(_word_before(SECRET_WORDS), 1).when(_word_before(PUBLIC_WORDS), 0),
        "mixture": F.when(mixed >= 4, 1).when(mixed <= 1, 0),
    }


def _luhn(digits: Column) -> Column:
    """Whether a text of digits has a valid check digit."""
    n = F.length(digits)

    def value(i: Column) -> Column:
        digit = F.substring(digits, n - i, F.lit(1)).cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.sequence(F.lit(0), n - 1), value), F.lit(0), lambda a, b: a + b) % 10 == 0


def _is_valid() -> Column:
    """Whether a match of one of the exact forms holds what the form promises."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^{part}(?:\.{part}){{3}}$"))
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .when(F.col("kind") == "card", F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False))
        .otherwise(True)
    )


def _matches(texts: DataFrame) -> DataFrame:
    """Every match of every pattern with its place in the text and the text before it.

    A text split at its matches gives the gaps between them; their lengths and
    those of the matches add up to the positions.
    """

    def parts(kind: str) -> Column:
        pattern = F.lit(PATTERNS[kind])
        gaps = F.transform(
            F.split("text", PATTERNS[kind]),
            lambda gap: F.struct(F.length(gap).alias("length"), F.right(gap, F.lit(CONTEXT)).alias("end")),
        )
        found = F.regexp_extract_all("text", pattern, F.lit(0))
        return F.when(F.regexp_like("text", pattern), F.struct(F.lit(kind).alias("kind"), F.arrays_zip(gaps.alias("gap"), found.alias("match")).alias("parts")))

    order = Window.partitionBy("row_a", "row_b", "kind").orderBy("nth")
    end = F.sum(F.col("part.gap.length") + F.length("part.match")).over(order)
    return (
        texts.select("row_a", "row_b", F.explode(F.filter(F.array(*map(parts, KINDS)), lambda x: x.isNotNull())).alias("found"))
        .select("row_a", "row_b", "found.kind", F.posexplode("found.parts").alias("nth", "part"))
        .where("part.match is not null")
        .dropDuplicates(["row_a", "row_b", "kind", "nth"])
        .select("row_a", "row_b", "kind", F.col("part.match").alias("match"), F.col("part.gap.end").alias("before"), end.alias("end"))
        .withColumn("start", F.col("end") - F.length("match"))
    )


def estimate_reliabilities(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]], list[dict[int, float]]]:
    """Share of private candidates, and how often each labeler votes 1 or 0 on private and on public ones.

    ``patterns`` has each combination of votes with its number of candidates.
    Expectation-maximisation starts from the majority of the votes.
    """
    labelers = range(len(patterns[0][0]))
    belief = {votes: (1 + sum(v == 1 for v in votes)) / (2 + sum(v is not None for v in votes)) for votes, _ in patterns}
    for _ in range(rounds):
        private = sum(belief[votes] * n for votes, n in patterns)
        public = sum((1 - belief[votes]) * n for votes, n in patterns)
        share = (private + 1) / (private + public + 2)
        rates: tuple[list[dict[int, float]], list[dict[int, float]]] = ([], [])
        for labeler in labelers:
            for side, (rate, right) in enumerate(((rates[0], 1), (rates[1], 0))):
                # Two votes in favour of the labeler keep it from being turned around by few candidates.
                cast = {vote: 0.5 + 2 * (vote == right) for vote in (0, 1)}
                for votes, n in patterns:
                    if votes[labeler] is not None:
                        cast[votes[labeler]] += n * (belief[votes] if side == 0 else 1 - belief[votes])
                rate.append({vote: x / (cast[0] + cast[1]) for vote, x in cast.items()})
        for votes, _ in patterns:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(rates[0][i][v] / rates[1][i][v]) for i, v in enumerate(votes) if v is not None)
            belief[votes] = 1 / (1 + math.exp(-max(min(odds, 30), -30)))
    return share, rates[0], rates[1]


def _secret_probability(candidates: DataFrame) -> Column:
    """The trained classifier as a column over the candidates."""
    votes = _votes()
    features = {
        **{f"{name}_{vote}": F.coalesce((column == vote).cast("double"), F.lit(0.0)) for name, column in votes.items() for vote in (0, 1)},
        "long": (F.length("match") >= 18).cast("double"),
    }
    patterns = candidates.select(*(c.alias(n) for n, c in {**votes, **features}.items())).groupBy(*votes, *features).count()
    counted = patterns.collect()
    if not counted:
        return F.lit(0.0)
    share, private, public = estimate_reliabilities([(tuple(row[name] for name in votes), row["count"]) for row in counted])
    odds = F.lit(math.log(share / (1 - share)))
    for name, yes, no in zip(votes, private, public, strict=True):
        weight = F.when(F.col(name) == 1, math.log(yes[1] / no[1])).when(F.col(name) == 0, math.log(yes[0] / no[0]))
        odds += F.coalesce(weight, F.lit(0.0))
    belief = 1 / (1 + F.exp(-odds))
    # Each combination is trained as both labels, weighted by how probable each is.
    weighted = patterns.withColumn(
        "labelled",
        F.explode(F.array(*(F.struct(F.lit(y).alias("label"), (p * F.col("count")).alias("weight")) for y, p in ((1.0, belief), (0.0, 1 - belief))))),
    ).select(*features, "labelled.*")
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(weighted)
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(rows)
    score = F.lit(float(model.intercept))
    for weight, column in zip(model.coefficients, features.values(), strict=True):
        score += float(weight) * column
    return 1 / (1 + F.exp(-score))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """All personal data in every document, as spans in code points.

    Returns one row per input row: ``id`` and ``spans``, an array of (``order``,
    ``start``, ``end``, ``kind``, ``match``) sorted by kind and start, empty where nothing
    was found. Spans of different kinds may overlap. A null or empty text has no
    spans; repeated rows get equal results. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    row_a, row_b = row_fingerprint(F.col(id_col), text)
    texts = docs.select(F.col(id_col).alias("id"), text.alias("text"), row_a.alias("row_a"), row_b.alias("row_b"))
    found = saved(_matches(texts))
    candidates = found.where(F.col("kind") == "secret")
    accepted = found.where(
        F.when(F.col("kind") == "secret", _secret_probability(candidates) >= threshold).otherwise(_is_valid())
    )
    span = F.struct(
        F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order"), "start", "end", "kind", "match"
    )
    spans = accepted.groupBy("row_a", "row_b").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return texts.select("id", "row_a", "row_b").join(spans, ["row_a", "row_b"], "left").select(
        "id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans")
    )
