"""License detection for a file tree, using only built-in Spark functions.

Comments, notices and license files are matched to templates by sparse TF-IDF cosine similarity over word unigrams and
bigrams. Passages are deduplicated, so each is scored only once. A file with no license of its own inherits one from
the nearest ancestor directory that contains a license file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    unhex,
    when,
    zip_with,
)

from clickloom.llm.joins import skew_aware_left_join
from clickloom.llm.license_texts import TEMPLATES
from clickloom.operators.skew import salted_join
from clickloom.workspace import materialize, get_shuffle_partitions

UNRECOGNISED = "NOASSERTION"
RESULT_COLUMNS = ("license", "similarity", "license_path", "inherited")

LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[^/.]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?\z"
NOTICE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|(?:released|distributed)\W+under|rights\W+reserved|public\W+domain"
LICENSE_FILE_REFERENCE_PATTERN = r"\b(?:LICEN[CS]E|COPYING)\b"
ALL_RIGHTS_RESERVED_PATTERN = r"(?i)\A\W*all\W+rights\W+reserved\W*\z"

FIRST_CODE_LINE_PATTERN = r"(?m)^(?![ \t]*(?:#|//|/\*|\*|--|;|%|<!--|$))"
BLOCK_COMMENT_DELIMITERS = (
    ("/*", "*/"),
    ("<!--", "-->"),
    ("(*", "*)"),
    ("{-", "-}"),
    ("<#", "#>"),
    ("--[[", "]]"),
)
DOCSTRING_DELIMITERS = (
    ('"' * 3, '"' * 3),
    ("'" * 3, "'" * 3),
    ("=begin", "\n=end"),
    ("=pod", "\n=cut"),
)

# Possessive quantifiers avoid a stack overflow on long runs. Any line without letters or digits is a paragraph break.
LINE_COMMENTS_PATTERN = r"(?m)^[ \t]*(?:(?:#|//|--|;|%).*\s*)++"
PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\d\n]*+\n)++"
SENTENCE_BREAK_PATTERN = rf"(?<=[.!?])(?<!\b[vV]\.)\s+|{PARAGRAPH_BREAK_PATTERN}"


def detect_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.6,
) -> DataFrame:
    """Detect the license of each row of ``files`` (``path``, ``text``), adding or replacing the result columns.

    The columns are ``license``, the ``similarity`` to its template, the ``license_path`` of the declaring file, and
    whether the license is ``inherited``. Among matches at or above ``threshold``, the one with the largest template
    overlap is chosen, with ties broken by name. An unmatched license file yields ``NOASSERTION`` and still overrides
    licenses in ancestor directories. Null and empty texts declare no license. Rows with the same path are treated as
    one file. All four columns are null if no license applies or the path is null.
    """
    valid_files = files.select("path", "text").where(col("path").isNotNull())
    passages = materialize(
        _extract_passages(valid_files).withColumn("passage", unhex(md5("text"))),
        "passages",
    )
    # Repartition explicitly: passages explode into many terms, so Spark must not size these tasks by input size.
    unique_passages = (
        passages.drop("path")
        .distinct()
        .repartition(get_shuffle_partitions(files.sparkSession), "passage")
    )
    passage_matches = match_templates(unique_passages, templates, threshold)
    file_matches = salted_join(
        passages.select("path", "passage"), passage_matches, ["passage"]
    ).select("path", "match")

    fallback_match = when(
        col("path").rlike(LICENSE_FILE_PATTERN),
        _match_struct(lit(0.0), lit(UNRECOGNISED), lit(0.0)),
    )
    declared = (
        valid_files.select("path", fallback_match.alias("match"))
        .unionByName(file_matches)
        .groupBy("path")
    )
    declared = declared.agg(F.min("match").alias("match")).withColumn(
        "directory", _directory(col("path"))
    )
    own_license = when(
        col("match").isNotNull(), col("match").withField("license_path", col("path"))
    )
    declared = materialize(
        declared.select("path", "directory", own_license.alias("own")), "licenses"
    )

    effective_license = coalesce("own", "above")
    resolved = salted_join(
        declared, _find_nearest_license_files(declared), ["directory"], "left"
    ).select(
        "path",
        *(effective_license[name].alias(name) for name in RESULT_COLUMNS[:-1]),
        when(effective_license.isNotNull(), col("own").isNull()).alias("inherited"),
    )
    return skew_aware_left_join(files.drop(*RESULT_COLUMNS), resolved, ["path"])


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return the best template ``match`` for each distinct ``passage`` whose ``text`` scores at least ``threshold``.

    IDF is computed over the templates, since they are what must be distinguished. Out-of-vocabulary terms get a
    document frequency of 1. Only the templates' inverted index is broadcast.
    """
    template_structs = [
        struct(lit(name).alias("license"), lit(text).alias("text"))
        for name, text in templates
    ]
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        posexplode(array(*template_structs))
    )
    terms = _term_frequencies(
        templates_df.select(col("pos").alias("template"), "col.*"),
        ["template", "license"],
    )

    def idf(doc_freq: Column) -> Column:
        return 1 + log((1 + len(templates)) / (1 + doc_freq))

    terms = terms.withColumn("idf", idf(count("*").over(Window.partitionBy("term"))))
    posting = struct(
        "template",
        "license",
        _l2_normalized_weight("template").alias("template_weight"),
    )
    inverted_index = (
        terms.withColumn("posting", posting)
        .groupBy("term", "idf")
        .agg(collect_list("posting").alias("postings"))
    )

    weighted_terms = (
        _term_frequencies(passages, ["passage"])
        .join(broadcast(inverted_index), "term", "left")
        .withColumn("idf", coalesce("idf", idf(lit(1))))
        .withColumn("weight", _l2_normalized_weight("passage"))
    )
    scores = (
        weighted_terms.select(
            "passage",
            "weight",
            (col("tf") * col("idf")).alias("mass"),
            inline("postings"),
        )
        .groupBy("passage", "template", "license")
        .agg(
            *(
                F.round(F.sum(col(col_name) * col("template_weight")), 9).alias(
                    col_name
                )
                for col_name in ("weight", "mass")
            )
        )
    )
    best_match = F.min(_match_struct(col("mass"), col("license"), col("weight"))).alias(
        "match"
    )
    return scores.where(col("weight") >= threshold).groupBy("passage").agg(best_match)


def _match_struct(overlap: Column, license_id: Column, similarity: Column) -> Column:
    """Build a struct that sorts by descending overlap, so a full header outranks the "All rights reserved" in it."""
    return struct(
        (-overlap).alias("rank"),
        license_id.alias("license"),
        similarity.alias("similarity"),
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``text`` of each passage that may declare a license.

    Passages are whole comments, the line, sentence and paragraph around each notice keyword, and the span from the
    first such paragraph to the last. License files also contribute their full text and each of their paragraphs.
    """
    text = col("text")
    notice_text = col("noticed")

    def has_keyword(passage: Column) -> Column:
        return passage.rlike(NOTICE_KEYWORD_PATTERN)

    def is_notice(sentence: Column) -> Column:
        """Match keywords, but treat "All rights reserved" as copyright boilerplate if a license file is referenced."""
        return has_keyword(sentence) & ~(
            col("defers") & sentence.rlike(ALL_RIGHTS_RESERVED_PATTERN)
        )

    files = (
        files.withColumn("noticed", when(has_keyword(text), text).otherwise(""))
        .withColumns(
            {
                "paragraphs": split(notice_text, PARAGRAPH_BREAK_PATTERN),
                "defers": notice_text.rlike(LICENSE_FILE_REFERENCE_PATTERN),
            }
        )
        .withColumn(
            "cued",
            transform(
                "paragraphs",
                lambda paragraph, index: when(has_keyword(paragraph), index + 1),
            ),
        )
    )
    first_pos = array_min("cued")
    last_pos = array_max("cued")
    license_file_passages = when(
        col("path").rlike(LICENSE_FILE_PATTERN),
        array_prepend(split(text, r"\n\s*\n"), text),
    )
    passages = concat(
        license_file_passages.otherwise(array()),
        _extract_comments(text),
        F.filter(split(notice_text, "\n"), has_keyword),
        F.filter(split(notice_text, SENTENCE_BREAK_PATTERN), is_notice),
        F.filter("paragraphs", has_keyword),
        array(
            array_join(
                F.slice("paragraphs", first_pos, last_pos - first_pos + 1), "\n\n"
            )
        ),
    )
    return files.select("path", explode(array_distinct(passages)).alias("text")).where(
        text != ""
    )


def _extract_comments(text: Column) -> Column:
    """Extract the leading comment header, each run of line comments, and every block comment and docstring."""
    header_end = regexp_instr(text, lit(FIRST_CODE_LINE_PATTERN))
    header = when(header_end == 0, text).otherwise(F.left(text, header_end - 1))
    # Match each comment style separately so a stray opener cannot mask the others. An unclosed one ends its own search.
    patterns = (
        rf"(?s)\Q{opener}\E(?:(.*?)\Q{closer}\E|.*)"
        for opener, closer in BLOCK_COMMENT_DELIMITERS + DOCSTRING_DELIMITERS
    )
    block_comments = (regexp_extract_all(text, lit(pattern), 1) for pattern in patterns)
    return concat(
        array(header),
        regexp_extract_all(text, lit(LINE_COMMENTS_PATTERN), 0),
        *block_comments,
    )


def _term_frequencies(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute sublinear TF for word unigrams and bigrams. A version like 2.1 is one token; 2.0 is normalized to 2."""
    normalized_text = regexp_replace(lower("text"), r"(?<=\d)\.0\b", "")
    tokenized = texts.select(
        *keys,
        regexp_extract_all(normalized_text, lit(r"\p{L}+|\d+(?:\.\d+)?"), 0).alias(
            "words"
        ),
    )
    bigrams = zip_with(
        "words",
        F.slice("words", 2, size("words")),
        lambda left, right: concat(left, lit(" "), right),
    )
    terms = tokenized.select(
        *keys, explode(concat("words", array_compact(bigrams))).alias("term")
    )
    return terms.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _l2_normalized_weight(vector_id_col: str) -> Column:
    weight = col("tf") * col("idf")
    return weight / sqrt(F.sum(weight * weight).over(Window.partitionBy(vector_id_col)))


def _directory(path: Column) -> Column:
    """Return the path up to and including its last slash."""
    return F.left(path, length(path) - length(substring_index(path, "/", -1)))


def _find_nearest_license_files(declared: DataFrame) -> DataFrame:
    """Join each distinct directory's ancestors (including itself) with the license files and keep the deepest match."""
    license_files = declared.where(col("path").rlike(LICENSE_FILE_PATTERN))
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor")).agg(
        F.min("own").alias("above")
    )
    path_segments = (
        declared.select("directory")
        .distinct()
        .withColumn("steps", split("directory", "/"))
    )
    ancestor_paths = transform(
        "steps",
        lambda _, depth: array_join(array_append(F.slice("steps", 1, depth), ""), "/"),
    )
    ancestors = materialize(
        path_segments.select(
            "directory", posexplode(ancestor_paths).alias("depth", "ancestor")
        ),
        "ancestors",
    )
    ancestor_licenses = salted_join(
        ancestors, directory_licenses, ["ancestor"]
    ).groupBy("directory")
    return ancestor_licenses.agg(max_by("above", "depth").alias("above"))
