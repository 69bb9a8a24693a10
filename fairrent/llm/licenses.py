"""Detect the licence of every file in a directory tree using only built-in Spark functions.

Keywords locate licence notices anywhere in a file. The comment block, paragraph, sentence and line
around each keyword and, for a licence file, the full text are compared with templates by cosine
similarity of sparse unigram and bigram TF-IDF vectors. A file without a licence of its own
inherits that of the nearest directory, at or above its own, that has a licence file.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fairrent.llm.frames import prepare_lookup
from fairrent.llm.license_templates import load_default_templates
from fairrent.runtime import materialize, materialize_as_parquet
from fairrent.schema import quoted

UNRECOGNISED = "NOASSERTION"
LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[a-z0-9.]+)?(\.(txt|md|rst|lesser))?$"
)
# Keyword stems used to locate licence notices.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "warrant",
    "permission",
    "redistribut",
    "endorse",
    "released under",
    "available under",
    "distributed under",
    "creative commons",
    "mozilla",
)
KEYWORD_PATTERN = "|".join(
    keyword.replace(" ", r"\W++") for keyword in LICENSE_KEYWORDS
)
# A block comment or consecutive line comments. Possessive quantifiers prevent a stack overflow
# on long comments.
COMMENT_BLOCK = (
    r'(?ms)^[ \t]*+(?:/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z))'
    r"|(?:^[ \t]*+(?://|--|[#;%!*])[^\n]*+\n?)++"
)
# A line without a letter or digit: empty, a bare comment marker or a horizontal rule.
PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+(?=\n)"
SENTENCE_BREAK = r"\s(?<=[.!?]\s)(?<!\bv\.\s)"
# IDF for terms not found in any template, such as author names. Roughly that of a common term.
UNLISTED_IDF = 2.0
RESULT_COLUMNS = ("path", "license", "similarity", "origin", "license_path")


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = 0.6,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the ``keep`` columns and ``RESULT_COLUMNS`` for each (``path``, ``text``) row.

    ``origin`` is ``own``, ``inherited`` or ``none``, and ``license_path`` is the file the licence
    came from. A licence file that matches no template yields ``NOASSERTION`` and blocks inheritance
    from parent directories. A licence file's full-text match takes precedence over passage matches,
    since passages may mention other licences. Otherwise the match with the highest weighted term
    overlap is chosen, with ties broken by licence name, then path. ``similarity`` is the chosen
    licence's highest cosine similarity. Within a directory, ``COPYING.LESSER`` takes precedence
    over the longer licence it supplements.

    A null or empty text has no licence of its own, and a null path inherits none. Empty and ``.``
    path segments are ignored. Each input row produces one output row, including duplicates.
    """
    templates = (
        load_default_templates(files.sparkSession) if templates is None else templates
    )
    keep = [quoted(name) for name in keep if name not in RESULT_COLUMNS]
    is_license_file = F.col("path").rlike(LICENSE_FILE)
    license_text = F.when(is_license_file, F.col("text"))
    notices = files.select(
        F.struct(*keep, "path").alias("file"),
        _split_parent_path(F.col("path")).alias("directory"),
        is_license_file.alias("is_license_file"),
        F.when(F.isnull(license_text), _extract_keyword_context(F.col("text"))).alias(
            "around"
        ),
        license_text.alias("whole"),
    )
    notices = materialize_as_parquet(notices).withColumn(
        "notice", F.md5(F.coalesce("whole", F.to_json("around")))
    )

    matches = prepare_lookup(_match_notices(notices, templates, min_similarity))
    declared = materialize_as_parquet(
        notices.join(matches, "notice", "left").select(
            "file", "directory", "is_license_file", _get_declared_license().alias("own")
        )
    )

    resolved_license = F.coalesce("own", "inherited")
    origin = F.when(F.isnotnull("own"), "own").when(
        F.isnotnull("inherited"), "inherited"
    )
    return declared.join(
        prepare_lookup(_resolve_inherited_licenses(declared)), "directory", "left"
    ).select(
        "file.*",
        resolved_license["license"].alias("license"),
        resolved_license["similarity"].alias("similarity"),
        origin.otherwise("none").alias("origin"),
        resolved_license["path"].alias("license_path"),
    )


def _split_parent_path(path: Column) -> Column:
    """Split a file's parent path into an array of directory names."""
    segments = F.split(F.regexp_extract(path, r"(?s)^(.*)/", 1), "/")
    return F.filter(segments, lambda name: ~name.isin("", "."))


def _filter_by_keyword(passages: Column) -> Column:
    return F.filter(passages, lambda passage: passage.rlike(KEYWORD_PATTERN))


def _extract_keyword_context(text: Column) -> Column:
    """Return the comment ``blocks`` and ``paragraphs`` with a keyword, or null if the text has none."""
    text = F.lower(text)
    blocks = _filter_by_keyword(F.regexp_extract_all(text, F.lit(COMMENT_BLOCK), 0))
    paragraphs = _filter_by_keyword(F.split(text, PARAGRAPH_BREAK))

    def has_keyword(lowered: Column) -> Column:
        # Prefilter with substring checks so most texts skip the much slower regex.
        return reduce(
            or_, (lowered.contains(keyword.split()[0]) for keyword in LICENSE_KEYWORDS)
        ) & lowered.rlike(KEYWORD_PATTERN)

    context = F.struct(blocks.alias("blocks"), paragraphs.alias("paragraphs"))
    return F.when(F.exists(F.array(text), has_keyword), context)


def _extract_passages(context: Column) -> Column:
    """Extract candidate passages to match. Shorter ones isolate a notice from adjacent text.

    Paragraphs and sentences are included individually and concatenated, as a notice may span several.
    """
    paragraphs = context["paragraphs"]

    def split_and_filter(splitter: Callable[[Column], Column]) -> Column:
        return _filter_by_keyword(F.flatten(F.transform(paragraphs, splitter)))

    sentences = split_and_filter(lambda paragraph: F.split(paragraph, SENTENCE_BREAK))
    lines = split_and_filter(lambda paragraph: F.split(paragraph, "\n"))
    # Code and headings have no full stop, so a sentence may actually start on its first keyword line.
    suffix_pattern = rf"(?dms)^[^\n]*?(?:{KEYWORD_PATTERN}).*"
    suffixes = F.transform(
        sentences, lambda sentence: F.regexp_extract(sentence, suffix_pattern, 0)
    )
    concatenated = F.array(
        *(F.array_join(parts, "\n") for parts in (paragraphs, suffixes))
    )
    return F.array_distinct(
        F.concat(
            context["blocks"], concatenated, paragraphs, sentences, suffixes, lines
        )
    )


def _compute_term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term ``frequency`` of each unigram and bigram in each ``passage``."""
    normalised = F.replace(F.lower("passage"), F.lit("licence"), F.lit("license"))
    normalised = F.regexp_replace(normalised, r"v(?<!\wv)\.?\s*+(?=[0-9])", "version ")
    words = F.regexp_extract_all(normalised, F.lit(r"[\p{L}0-9]+(?:\.[0-9]+)?"), 0)
    bigrams = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat(a, ' ', b))"
    )
    return (
        passages.select(*keys, words.alias("words"))
        .selectExpr(*keys, f"explode(concat(words, array_compact({bigrams}))) AS term")
        .groupBy(*keys, "term")
        .agg((1 + F.ln(F.count("*"))).alias("frequency"))
    )


def _build_template_index(templates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each term's ``idf`` across licences and its L2-normalised weight (``share``) per template."""
    variants = templates.select("license", F.col("text").alias("passage")).dropna()
    variants = variants.distinct().withColumn(
        "template", F.xxhash64("license", "passage")
    )
    terms = materialize(_compute_term_frequencies(variants, ["license", "template"]))

    n_licenses = terms.select("license").distinct().count()
    smoothed_idf = 1 + F.ln((n_licenses + 1) / (F.count_distinct("license") + 1))
    idf = prepare_lookup(terms.groupBy("term").agg(smoothed_idf.alias("idf")))
    weight = F.col("frequency") * F.col("idf")
    normalised_weight = weight / F.sqrt(
        F.sum(weight**2).over(Window.partitionBy("template"))
    )
    postings = terms.join(idf, "term").select(
        "term", "license", "template", normalised_weight.alias("share")
    )
    return idf, prepare_lookup(postings)


def _match_notices(
    notices: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Find each distinct notice's ``match`` on its full text, falling back to its passages."""
    index = _build_template_index(templates)
    texts = notices.select("notice", "whole").dropna().distinct()
    full_matches = materialize(
        _find_best_matches(texts, F.array("whole"), index, min_similarity)
    )

    unmatched = texts.join(
        prepare_lookup(full_matches.select("notice")), "notice", "anti"
    )
    contexts = notices.select("notice", "around").dropna().distinct()
    contexts = contexts.union(
        unmatched.select("notice", _extract_keyword_context(F.col("whole")))
    )
    return full_matches.union(
        _find_best_matches(
            contexts, _extract_passages(F.col("around")), index, min_similarity
        )
    )


def _find_best_matches(
    notices: DataFrame,
    passages_col: Column,
    index: tuple[DataFrame, DataFrame],
    min_similarity: float,
) -> DataFrame:
    """Return each notice's best passage-to-template ``match``, if any reaches ``min_similarity``."""
    idf, postings = index
    # Repartition by notice before exploding to avoid shuffling the much larger set of term rows.
    n_partitions = int(notices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    notices = notices.repartition(n_partitions, "notice")
    passages = notices.select(
        "notice", F.posexplode(passages_col).alias("number", "passage")
    )
    weights = _compute_term_frequencies(passages, ["notice", "number"]).join(
        idf, "term", "left"
    )
    weight = F.col("frequency") * F.coalesce("idf", F.lit(UNLISTED_IDF))
    l2_norm = F.sqrt(F.sum(weight**2).over(Window.partitionBy("notice", "number")))
    vectors = weights.withColumns({"weight": weight, "length": l2_norm})

    dot_product = F.sum(F.col("weight") * F.col("share"))
    # Round so that floating-point summation order does not affect tie-breaking.
    scored = (
        vectors.join(postings, "term")
        .groupBy("notice", "number", "license", "template")
        .agg(
            F.round(-dot_product, 9).alias("rank"),
            F.round(dot_product / F.max("length"), 9).alias("similarity"),
        )
    )
    return (
        scored.where(F.col("similarity") >= min_similarity)
        .groupBy("notice", "license")
        .agg(F.min("rank").alias("rank"), F.max("similarity").alias("similarity"))
        .groupBy("notice")
        .agg(F.min(F.struct("rank", "license", "similarity")).alias("match"))
    )


def _get_declared_license() -> Column:
    """Return the licence a file declares, or null. The struct sorts the strongest match first."""
    declared_license = F.struct(
        F.coalesce("match.rank", F.lit(0.0)).alias("rank"),
        F.coalesce("match.license", F.lit(UNRECOGNISED)).alias("license"),
        F.col("file.path"),
        F.col("match.similarity"),
    )
    return F.when(F.isnotnull("match") | F.col("is_license_file"), declared_license)


def _resolve_inherited_licenses(declared: DataFrame) -> DataFrame:
    """Resolve each directory's ``inherited`` licence, deduplicating directories before the join."""
    licensed_dirs = declared.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    is_lesser = F.lower("own.path").endswith(".lesser") & F.col(
        "own.license"
    ).startswith("LGPL")
    best_match = F.min_by("own", F.struct(~is_lesser, "own"))
    ancestors = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    return (
        declared.select("directory")
        .distinct()
        .withColumn("ancestor", F.expr(f"explode({ancestors})"))
        .join(
            prepare_lookup(licensed_dirs.agg(best_match.alias("finding"))), "ancestor"
        )
        .groupBy("directory")
        .agg(F.max_by("finding", F.size("ancestor")).alias("inherited"))
    )
