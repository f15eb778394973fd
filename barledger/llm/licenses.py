"""Rule-based licence detection, evaluated as one SQL expression per document.

Text is split into sentences. Those about licensing are normalised and replaced by the identifiers
of known licence sentences, and the sequence of identifiers is matched against ordered rules
(German, Manabe and Inoue, "A sentence-matching method for automatic license identification of
source code files", 2010). The scan needs no Python UDF and no shuffle.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from barledger.functions.sql import let
from barledger.llm import license_rules as known
from barledger.llm.rows import wrap_rows, unwrap_rows

# Split on whitespace after terminal punctuation (except the abbreviations "v." and "ver."), or on
# a line that is blank or contains only comment markers.
_SENTENCE_END = r"(?<=[.!?])(?<!\b[vV]\.)(?<!\b[vV]er\.)\s+|\n[ \t\r*#/;-]*+\n"
_NORMALISATIONS = {"©": " copyright ", "licenc": "licens", "[^a-z0-9]+": " "}
_RESULT_COLUMNS = ("licenses", "terms", "sentence_ids")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences in `text` and add the results as columns.

    - `licenses`: the distinct licences detected, in order of appearance.
    - `terms`: the strictest of their `license_rules.TERMS`. If no licence is detected, `unknown`
      when the text has sentences about licensing, otherwise `none`.
    - `sentence_ids`: the identifiers of those sentences, with `UNKNOWN` for unmatched ones.

    Null and empty texts get empty arrays and `none`. Every row is scanned independently and in
    full, including duplicates, rows without an id and very long texts. Existing columns with these
    three names are replaced, all others are preserved, and empty input gives empty output.
    """
    scanned = wrap_rows(docs, scan=_license_scan_column())
    return unwrap_rows(scanned, **{name: col("scan")[name] for name in _RESULT_COLUMNS})


def filter_by_license_terms(docs: DataFrame, allowed: Collection[str]) -> DataFrame:
    """Return the rows whose `terms` from `scan_licenses` are in `allowed`, unchanged."""
    return docs.filter(_license_scan_column()["terms"].isin(*allowed))


def _license_scan_column() -> Column:
    terms_by_license = {
        name: terms for name, terms, _ in (*known.RULES, known.FALLBACK_RULE)
    }
    when_clauses = " ".join(
        f"WHEN arrays_overlap(found, {_array_literal(n for n in terms_by_license if terms_by_license[n] == terms)}) "
        f"THEN '{terms}'"
        for terms in reversed(known.TERMS)
    )
    result = f"""named_struct(
        'licenses', found,
        'terms', CASE WHEN size(ids) = 0 THEN 'none' {when_clauses} ELSE 'unknown' END,
        'sentence_ids', ids
    )"""
    licenses = f"if(size(ids) = 0, array(), {_apply_rules('ids')})"
    return expr(let("ids", _sentence_ids("text"), let("found", licenses, result)))


def _sentence_ids(text: str) -> str:
    has_legal_keyword = f"RLIKE r'(?i){known.LEGAL_KEYWORD_PATTERN}'"
    normalised = "lower(raw)"
    for pattern, replacement in _NORMALISATIONS.items():
        normalised = f"regexp_replace({normalised}, r'{pattern}', '{replacement}')"
    sentences = (
        f"filter(split({text}, r'{_SENTENCE_END}'), raw -> raw {has_legal_keyword})"
    )
    identifiers = let(
        "sentence", f"trim({normalised})", _extract_identifiers("sentence")
    )
    return f"if({text} {has_legal_keyword}, flatten(transform({sentences}, raw -> {identifiers})), array())"


def _extract_identifiers(sentence: str) -> str:
    """Build SQL that extracts a sentence's identifiers from left to right.

    Lines without terminal punctuation form one sentence, which may yield several identifiers.
    """

    def find_matches(patterns: Mapping[str, str]) -> str:
        match_structs = (
            rf"named_struct('at', regexp_instr({sentence}, r'\b(?:{pattern})\b'), 'rank', {rank}, "
            f"'id', '{name}')"
            for rank, (name, pattern) in enumerate(patterns.items())
        )
        return f"filter(array({', '.join(match_structs)}), hit -> hit.at > 0)"

    is_grant = f"{sentence} RLIKE r'{known.GRANT_PATTERN}' AND NOT {sentence} RLIKE r'{known.NEGATION_PATTERN}'"
    matches = f"concat({find_matches(known.CLAUSES)}, if({is_grant}, {find_matches(known.LICENSE_NAME_PATTERNS)}, array()))"
    first_per_position = (
        "filter(hits, (hit, i) -> NOT (hit.at <=> get(hits, i - 1).at)).id"
    )
    return let(
        "hits",
        f"sort_array({matches})",
        f"if(size(hits) = 0, array('UNKNOWN'), {first_per_position})",
    )


def _apply_rules(ids: str) -> str:
    """Build SQL that replaces each rule's matches with `<licence>` in turn, then extracts them."""

    def build_rule_struct(name: str, _: str, sequence: str) -> str:
        return f"named_struct('sequence', '(?<= ){sequence}(?= )', 'mark', '<{name}>')"

    def match_licenses(*rules: tuple[str, str, str]) -> str:
        rewritten = f"""aggregate(
            array({", ".join(build_rule_struct(*rule) for rule in rules)}),
            concat(' ', array_join({ids}, ' '), ' '),
            (left_over, rule) -> regexp_replace(left_over, rule.sequence, rule.mark)
        )"""
        return f"array_distinct(regexp_extract_all({rewritten}, '<([^>]+)>'))"

    return let(
        "open",
        match_licenses(*known.RULES),
        f"if(size(open) > 0, open, {match_licenses(known.FALLBACK_RULE)})",
    )


def _array_literal(values) -> str:
    return f"array({', '.join(map(repr, values))})"
