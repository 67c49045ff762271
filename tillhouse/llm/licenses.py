"""Detect the licence of each file in a directory tree using only Spark SQL.

Keywords are only used to locate possible notices. The candidate passages are the surrounding
paragraphs, sentences and lines with line wrapping removed, both individually and in contiguous
spans, plus the full text of licence files. Passages are matched against templates by the cosine
similarity of sparse TF-IDF vectors of word unigrams and bigrams. Similarity is computed with a join
on terms, once per distinct passage. A file with no licence of its own inherits from the licence
file in its nearest ancestor directory, found by joining directories on their path prefixes.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import texts
from tillhouse.llm.license_templates import RIGHTS_RESERVED, build_standard_templates
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import Workspace

MIN_SIMILARITY = 0.6

# Substrings and phrases that indicate licence text. The phrases also match across line breaks.
_LICENSE_KEYWORDS = (
    "cc0",
    "copyright",
    "licen",
    "permi",
    "redistribut",
    "rights",
    "warrant",
)
_LICENSE_PHRASE_PATTERN = r"cc\W++by|public\W++domain"
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
_WORD_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"

# Lines containing only comment markers count as blank.
_BLANK_LINE_PATTERN = r"\n[^\p{L}0-9\n]*+\n"
_SENTENCE_END_PATTERN = r"(?<=\w\w[.!?])\s"
_SEGMENT_DELIMITERS = {
    "paragraph": _BLANK_LINE_PATTERN,
    "sentence": f"{_BLANK_LINE_PATTERN}|{_SENTENCE_END_PATTERN}",
    "line": rf"\n|{_SENTENCE_END_PATTERN}",
}


def scan_licenses(
    files: DataFrame,
    templates: DataFrame | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match files (``doc_id``, ``path``, ``text``) to ``templates`` (``license``, ``text``).

    For each row, returns ``doc_id``, ``path``, ``license``, its ``origin`` (``own``, ``inherited``
    or ``none``), the match ``similarity`` and the ``license_path`` of the matched file. A match is
    discarded if an enclosing passage grants a different licence. Licence grants take precedence
    over a bare "all rights reserved" notice. Matches are then ranked by similarity, with ties
    broken by licence and path in ascending order.

    Files with null or empty text can only inherit a licence, files with a null path cannot inherit
    one, and unmatched licence files are skipped for inheritance. Long texts are not truncated.
    Duplicate rows get the same result. Rows with a null id are dropped, extra columns are ignored,
    and empty input produces an empty result.
    """
    if templates is None:
        templates = build_standard_templates(files.sparkSession)
    with Workspace(files.sparkSession) as work:
        prepared_files = work.step(_prepare_files(texts(files, "path")), "files")
        matches = _find_best_matches(prepared_files, templates, min_similarity, work)
        own_licenses = work.step(
            lookup_join(prepared_files.drop("text"), matches, ["wording"]),
            "own-licenses",
        )
        inherited_licenses = work.step(
            _resolve_inherited_licenses(own_licenses), "inherited-licenses"
        )
        has_own = F.col("own").isNotNull()
        has_inherited = F.col("inherited").isNotNull()
        effective_match = F.coalesce("own", "inherited.own")
        file_licenses = lookup_join(
            own_licenses, inherited_licenses, ["directory"]
        ).select(
            "doc_id",
            "path",
            effective_match["license"].alias("license"),
            F.when(has_own, "own")
            .when(has_inherited, "inherited")
            .otherwise("none")
            .alias("origin"),
            (1 - effective_match["distance"]).alias("similarity"),
            F.when(has_own, F.col("path"))
            .otherwise(F.col("inherited.path"))
            .alias("license_path"),
        )
        return work.result(file_licenses, "licenses")


def _has_license_keyword(text: Column) -> Column:
    return reduce(
        or_, (text.contains(keyword) for keyword in _LICENSE_KEYWORDS)
    ) | text.rlike(_LICENSE_PHRASE_PATTERN)


def _tokenize(column_name: str) -> Column:
    return F.regexp_extract_all(F.lower(column_name), F.lit(_WORD_PATTERN), 0)


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _prepare_files(files: DataFrame) -> DataFrame:
    """Derive each file's ``directory`` and flag licence files in ``governs``.

    The lowercased ``text`` and its digest (``wording``) are null unless it has a licence keyword.
    """
    text = F.col("text")
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    annotated = files.withColumns(
        {
            "text": F.lower(text),
            "governs": F.col("path").rlike(_LICENSE_FILE_PATTERN),
            "directory": F.array_join(
                F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
                "/",
            ),
        }
    )
    masked = annotated.withColumn("text", F.when(_has_license_keyword(text), text))
    digest = _digest(F.concat(F.col("governs").eqNullSafe(True).cast("string"), text))
    return masked.select(
        "doc_id", "path", "directory", "governs", "text", digest.alias("wording")
    )


def _split_into_segments(prepared_files: DataFrame) -> DataFrame:
    """Segment each distinct text at every ``level``, with word offsets [``start``, ``end``)."""
    unique_texts = prepared_files.filter(F.col("wording").isNotNull()).groupBy(
        "wording"
    )
    unique_texts = unique_texts.agg(
        F.first("text").alias("text"), F.first("governs").alias("governs")
    )
    splits = {
        level: F.split("text", delimiter)
        for level, delimiter in _SEGMENT_DELIMITERS.items()
    }
    splits["file"] = F.when(F.col("governs"), F.array("text"))
    segments_by_level = F.map_from_arrays(
        F.lit(list(splits)), F.array(*splits.values())
    )
    segments = (
        unique_texts.select(
            "wording", F.explode(segments_by_level).alias("level", "units")
        )
        .select("wording", "level", F.posexplode("units").alias("place", "unit"))
        .withColumns(
            {"words": _tokenize("unit"), "cued": _has_license_keyword(F.col("unit"))}
        )
        .filter(F.size("words") > 0)
    )
    end = F.sum(F.size("words")).over(
        Window.partitionBy("wording", "level").orderBy("place")
    )
    start = (F.col("end") - F.size("words")).alias("start")
    text = F.array_join("words", " ").alias("text")
    return segments.withColumn("end", end).select(
        "wording", "level", "cued", start, "end", text
    )


def _extract_candidate_passages(segments: DataFrame, reach: int) -> DataFrame:
    """Return the ``text``, ``start`` and ``end`` of every candidate notice per ``wording``.

    A span starts at or just before a segment with a keyword, and ends at or just after one. Its
    last segment starts within ``reach`` words of its first, and segments are never truncated.
    """
    has_keyword, start = F.col("cued"), F.col("start")
    window = Window.partitionBy("wording", "level").orderBy("start")
    flagged = segments.withColumns(
        {
            "opens": has_keyword | F.lead(has_keyword, default=False).over(window),
            "closes": has_keyword | F.lag(has_keyword, default=False).over(window),
        }
    )
    with_span_start = flagged.withColumn(
        "opened", F.max(F.when(F.col("opens"), start)).over(window)
    )
    lookahead = F.collect_list(F.struct("end", "closes", "text")).over(
        window.rangeBetween(0, reach)
    )
    span_segments = F.filter("ahead", lambda segment: segment["end"] <= F.col("end"))
    spans = (
        with_span_start.filter(start - F.col("opened") <= reach)
        .withColumn("ahead", lookahead)
        .filter("opens")
        .withColumn(
            "end",
            F.explode(F.filter("ahead", lambda segment: segment["closes"])["end"]),
        )
        .select(
            "wording",
            "start",
            "end",
            F.array_join(span_segments["text"], " ").alias("text"),
        )
    )
    # Also combine all sentences with a keyword, however far apart. This passage may have gaps,
    # so it gets a zero-length range and never encloses another passage.
    sentences = segments.filter(has_keyword & (F.col("level") == "sentence")).groupBy(
        "wording"
    )
    joined_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("start", "text")))["text"], " "
    )
    return spans.union(sentences.agg(F.min(start), F.min(start), joined_text))


def _compute_term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in each ``text``."""
    bigrams = F.transform(
        "words", lambda word, i: F.concat(word, F.lit(" "), F.get("words", i + 1))
    )
    terms = F.explode(F.concat("words", F.array_compact(bigrams))).alias("term")
    occurrences = passages.select(*keys, _tokenize("text").alias("words")).select(
        *keys, terms
    )
    return occurrences.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _build_vocabulary(templates: DataFrame, n_templates: int) -> DataFrame:
    """Build an inverted index of each term's ``idf`` and L2-normalised template ``weights``."""
    keyed_templates = templates.withColumn("template", F.xxhash64("license", "text"))
    terms = _compute_term_frequencies(keyed_templates, "license", "template")
    with_idf = terms.withColumn(
        "idf", _idf(F.count("*").over(Window.partitionBy("term")), n_templates)
    )
    weight = F.col("tf") * F.col("idf")
    normalised_weight = weight / F.sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    by_term = with_idf.withColumn("weight", normalised_weight).groupBy("term", "idf")
    return by_term.agg(
        F.collect_list(F.struct("license", "template", "weight")).alias("weights")
    )


def _idf(doc_freq: Column, n_templates: int) -> Column:
    return 1 + F.log((1 + n_templates) / (1 + doc_freq))


def _find_best_matches(
    prepared_files: DataFrame,
    templates: DataFrame,
    min_similarity: float,
    work: Workspace,
) -> DataFrame:
    """Return the best match per ``wording`` as ``own``, a struct that sorts best match first."""
    templates = work.step(
        templates.select("license", "text").dropna().distinct(), "templates"
    )
    max_template_words = templates.agg(F.max(F.size(_tokenize("text")))).first()[0] or 0
    # Allow twice the longest template's length, to leave room for names, numbering and extra text.
    passages = _extract_candidate_passages(
        work.step(_split_into_segments(prepared_files), "units"),
        reach=2 * max_template_words,
    )
    passages = work.step(
        passages.withColumn("notice", _digest(F.col("text"))), "passages"
    )
    closest_templates = _find_closest_templates(
        passages, templates, min_similarity, work
    )
    matches = lookup_join(passages.drop("text"), closest_templates, ["notice"], "inner")
    # Of the matches starting at or before this one, the last to end is its outermost enclosing
    # match (possibly itself).
    window = Window.partitionBy("wording", "own.reserved").orderBy("start")
    outermost = F.min(F.struct(-F.col("end"), "start", "own")).over(window)["own"]
    flagged = matches.withColumn("agrees", F.col("own.license") == outermost["license"])
    # A notice overridden once (e.g. a title missing its version) is discarded throughout its file.
    notices = flagged.groupBy("wording", "notice", "own").agg(
        F.bool_and("agrees").alias("agrees")
    )
    valid_notices = notices.filter("agrees")
    return work.step(
        valid_notices.groupBy("wording").agg(F.min("own").alias("own")), "matches"
    )


def _find_closest_templates(
    passages: DataFrame, templates: DataFrame, min_similarity: float, work: Workspace
) -> DataFrame:
    """Return the best match (``own``) for each distinct ``notice`` meeting ``min_similarity``."""
    n_templates = templates.count()
    vocabulary = work.step(_build_vocabulary(templates, n_templates), "vocabulary")
    unique_passages = passages.groupBy("notice").agg(F.first("text").alias("text"))
    terms = work.step(_compute_term_frequencies(unique_passages, "notice"), "terms")

    notice_weight = F.col("tf") * F.coalesce("idf", _idf(F.lit(0), n_templates))
    # Accumulate each notice's dot product with itself (its squared norm) under a null template.
    self_entry = F.array(
        F.struct(
            F.lit(None).alias("license"),
            F.lit(None).alias("template"),
            notice_weight.alias("weight"),
        )
    )
    dot_products = (
        lookup_join(terms, vocabulary, ["term"])
        .select("*", F.inline(F.coalesce(F.concat("weights", self_entry), self_entry)))
        .groupBy("notice", "license", "template")
        .agg(F.sum(notice_weight * F.col("weight")).alias("product"))
    )
    squared_norm = F.max(F.when(F.col("template").isNull(), F.col("product")))
    norm = F.sqrt(squared_norm.over(Window.partitionBy("notice")))
    # Round so that floating-point summation order cannot affect tie-breaking.
    scored = dot_products.withColumn(
        "distance", F.round(1 - F.col("product") / norm, 9)
    )
    match = F.struct(
        (F.col("license") == RIGHTS_RESERVED).alias("reserved"), "distance", "license"
    )
    candidates = scored.filter(
        F.col("template").isNotNull() & (F.col("distance") <= 1 - min_similarity)
    )
    return work.step(
        candidates.groupBy("notice").agg(F.min(match).alias("own")), "closest"
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Find the best licence file in each directory or, failing that, its nearest ancestor."""
    license_files = files.filter(F.col("governs") & F.col("own").isNotNull())
    directory_licenses = license_files.groupBy(
        F.col("directory").alias("ancestor")
    ).agg(F.min(F.struct("own", "path")).alias("file"))
    directories = (
        files.filter(F.col("directory").isNotNull()).select("directory").distinct()
    )
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestors = directories.withColumn("depth", F.explode(depths))
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    by_directory = lookup_join(
        ancestors, directory_licenses, ["ancestor"], "inner"
    ).groupBy("directory")
    return by_directory.agg(F.max_by("file", "depth").alias("inherited"))
