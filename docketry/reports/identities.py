"""Entity resolution for parties across cases.

Names are first normalised for letter case, accents, punctuation and whitespace, and a name with
a typo is corrected to a similar, well-attested name. How matching names are resolved then depends
on the kind of party.

- Organisation names are assumed to be unique, so each canonical name is one entity in all cases.
- Different people can share a name, so their records are linked only with supporting evidence.
- A placeholder such as `John Doe`, or a missing name, is never linked across cases.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    lower,
    md5,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from docketry.operators.graphs import resolve_chain_roots, connected_components
from docketry.operators.joins import skew_join, split_by_key_membership
from docketry.operators.rows import repartition_if_small
from docketry.operators.similarity import find_similar_names
from docketry.sources.scratch import materialize

# Keywords that identify a company or public body, and the pattern for placeholder names.
ORGANISATION_WORDS = (
    "agency association authority bank board bureau city co college commission company corp "
    "corporation council county department district fund group hospital inc incorporated "
    "insurance limited llc llp lp ltd office partners plc school services state states trust "
    "union university"
).split()
PLACEHOLDER_NAME_PATTERN = (
    r"^(?:(?:unnamed|unknown|sealed|anonymous)(?: \w+)?|(?:john |jane )?does?|n a|et al)"
    r"(?: (?:through|inclusive|\d+|[ivx]+))*+$"
)

# Minimum frequency ratio of a correction to its suspected typo. The threshold is lower for a word
# that occurs in only one distinct name, since there is no other evidence that it is a real word.
TYPO_FREQUENCY_RATIO = 50
SINGLE_WORD_FREQUENCY_RATIO = 5

# Limits on the number and length of the most frequent words that are broadcast.
_COMMON_WORDS = 100_000
_COMMON_WORD_LENGTH = 40

_ACCENT_MAP = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter and letter.islower()
}


def resolve_litigant_identities(
    documents: DataFrame, searched_cases: DataFrame | None = None
) -> DataFrame:
    """Return one row per document party (`file_path`, 1-based `party_no`) with its resolved identity.

    `canonical_name` is the normalised, corrected name and `litigant_kind` is `organisation`,
    `person` or `unnamed`. `litigant_id` is the kind followed by an organisation's canonical name,
    a person's first listing or a placeholder's position in its case, so it does not depend on
    input order or partitioning.

    `searched_cases` holds additional cases from the courts' party lists, which include addresses.
    Their rows have a null `file_path`.
    """
    listings = _extract_party_listings(documents)
    if searched_cases is not None:
        null_columns = dict.fromkeys(
            ["file_path", "lead_case_id"], expr("string(null)")
        )
        listings = listings.union(
            _extract_party_listings(
                searched_cases.withColumns(null_columns), "party.address"
            )
        )
    # Materialize listings once. Only candidates for typo correction or linking are shuffled.
    listings = materialize(listings.withColumn("kind", _classify_litigant("name")))
    corrections = _find_spelling_corrections(listings)
    typo_candidates, clean_listings = split_by_key_membership(
        listings, corrections, "name"
    )
    corrected_listings = materialize(
        skew_join(typo_candidates, corrections, ["name"], "left", spread_by="listing")
        .withColumn("spelling", coalesce("spelling", "name"))
        .withColumn("kind", _classify_litigant("spelling"))
    )
    parties = clean_listings.withColumn("spelling", col("name")).unionByName(
        corrected_listings
    )
    identity_sql = """CASE kind
        WHEN 'organisation' THEN spelling
        WHEN 'person' THEN coalesce(first_listing, listing)
        ELSE concat(coalesce(ucid, file_path), '#', string(party_no))
    END"""
    person_links = _link_person_listings(parties.filter("kind = 'person'"))
    link_candidates, unlinked = split_by_key_membership(
        parties, person_links, "listing"
    )
    resolved = link_candidates.join(person_links, "listing", "left").unionByName(
        unlinked, allowMissingColumns=True
    )
    return resolved.selectExpr(
        "file_path",
        "party_no",
        "ucid",
        "party_name",
        "party_type",
        f"concat(kind, ':', {identity_sql}) AS litigant_id",
        "kind AS litigant_kind",
        "nullif(spelling, '') AS canonical_name",
    )


def _normalize_party_name(name: Column) -> Column:
    """Lowercase a name, strip accents and punctuation, and collapse whitespace."""
    lowered = lower(name)
    folded = translate(lowered, "".join(_ACCENT_MAP), "".join(_ACCENT_MAP.values()))
    is_ascii = octet_length(name) == length(name)
    unaccented = when(is_ascii, lowered).otherwise(regexp_replace(folded, "ß", "ss"))
    return trim(
        regexp_replace(regexp_replace(unaccented, "[.'’]", ""), r"[^\p{L}\p{N}]+", " ")
    )


def _classify_litigant(column: str) -> Column:
    name = col(column)
    return (
        when(
            name.isNull() | (name == "") | name.rlike(PLACEHOLDER_NAME_PATTERN),
            "unnamed",
        )
        .when(name.rlike(rf"\b(?:{'|'.join(ORGANISATION_WORDS)})\b"), "organisation")
        .otherwise("person")
    )


def _extract_party_listings(
    documents: DataFrame, address: str = "string(null)"
) -> DataFrame:
    """Return one row per party, with its normalised `name` and the attributes used for linking."""

    def hash_side_names(side: str) -> Column:
        """Return an order-independent hash of the party names on one side, or null if there are none."""
        raw_names = expr(
            f"filter(parties, p -> lower(trim(p.party_type)) = '{side}').name"
        )
        names = F.filter(
            transform(raw_names, _normalize_party_name), lambda name: name != ""
        )
        joined_names = array_join(sort_array(array_distinct(names)), ",")
        return md5(nullif(joined_names, lit(""))).alias(side)

    cases = repartition_if_small(documents).select(
        "file_path",
        "ucid",
        "court",
        "parties",
        "lead_case_id",
        hash_side_names("plaintiff"),
        hash_side_names("defendant"),
    )
    side_sql = "lower(trim(party.party_type))"
    return cases.selectExpr(
        "* EXCEPT (parties)", "posexplode(parties) AS (i, party)"
    ).select(
        "file_path",
        "ucid",
        "court",
        "lead_case_id",
        expr("bigint(i + 1) AS party_no"),
        expr("concat(coalesce(file_path, ucid), '#', string(i + 1)) AS listing"),
        expr("party.name AS party_name"),
        "party.party_type",
        _normalize_party_name(col("party.name")).alias("name"),
        transform("party.counsel.name", _normalize_party_name).alias("lawyers"),
        # Use only the house number and street name, to tolerate abbreviations and a missing town.
        substring_index(_normalize_party_name(expr(address)), " ", 2).alias("house"),
        expr(
            f"decode({side_sql}, 'plaintiff', defendant, 'defendant', plaintiff) AS opponents"
        ),
    )


def _find_spelling_corrections(listings: DataFrame) -> DataFrame:
    """Map each misspelled `name` to its corrected `spelling`.

    Many distinct parties have names one edit apart, so edit distance alone is not enough. A name
    is treated as a typo only if a similar name with the same numbers occurs at least as often, and
    that name's differing word is far more frequent across all names (`TYPO_FREQUENCY_RATIO`).
    """
    name_counts = materialize(listings.filter("name != ''").groupBy("name").count())
    word_frequencies = materialize(
        name_counts.selectExpr("count", "explode(split(name, ' ')) AS word")
        .groupBy("word")
        .agg(expr("sum(count) AS frequency"), expr("count(*) = 1 AS is_lone"))
        .withColumn(
            "needed",
            expr(
                f"frequency * if(is_lone, {SINGLE_WORD_FREQUENCY_RATIO}, {TYPO_FREQUENCY_RATIO})"
            ),
        )
    )
    differing_words = materialize(
        _find_differing_words(
            find_similar_names(name_counts, max_distance=1), word_frequencies
        )
    )
    is_typo = "min(frequency) FILTER (WHERE NOT in_typo) >= min(needed) FILTER (WHERE in_typo)"
    correction_edges = (
        skew_join(
            differing_words, word_frequencies, ["word"], "inner", spread_by="source"
        )
        .groupBy("source", "meant")
        .agg(expr(f"{is_typo} AS is_typo"))
        .filter("is_typo")
        .groupBy("source")
        .agg(expr("max_by(meant.name, struct(meant.count, meant.name)) AS target"))
    )
    return resolve_chain_roots(correction_edges).selectExpr(
        "source AS name", "root AS spelling"
    )


def _find_differing_words(
    name_pairs: DataFrame, word_frequencies: DataFrame
) -> DataFrame:
    """Return the words that differ between each suspected typo `source` and its correction `meant`.

    `in_typo` indicates which name contains the `word`. The number of pairs grows faster than the
    number of names, but most pairs differ in two common words such as first names. Broadcast joins
    filter those out before any further shuffle.
    """

    def extract_numbers(side: str) -> Column:
        return regexp_extract_all(f"{side}.name", lit(r"\d+|\b[ivx]+\b"), 0)

    def exclusive_words(side: str, other_side: str) -> Column:
        words = array_except(
            split(f"{side}.name", " "), split(f"{other_side}.name", " ")
        )
        return words.alias(f"{side}_words")

    common_words = materialize(
        word_frequencies.filter(f"length(word) <= {_COMMON_WORD_LENGTH}")
        .orderBy(desc("frequency"), "word")
        .limit(_COMMON_WORDS)
    )
    typo_lookup = broadcast(common_words.selectExpr("word AS typo_word", "needed"))
    correction_lookup = broadcast(
        common_words.selectExpr("word AS meant_word", "frequency")
    )
    unpivot_sql = "stack(2, true, typo_words, false, meant_words) AS (in_typo, words)"
    return (
        name_pairs.selectExpr("stack(2, a, b, b, a) AS (typo, meant)")
        .filter(
            expr("meant.count >= typo.count")
            & (extract_numbers("typo") == extract_numbers("meant"))
        )
        .select(
            "typo",
            "meant",
            exclusive_words("typo", "meant"),
            exclusive_words("meant", "typo"),
        )
        .join(typo_lookup, expr("typo_word = get(typo_words, 0)"), "left")
        .join(correction_lookup, expr("meant_word = get(meant_words, 0)"), "left")
        .filter("size(typo_words) > 1 OR coalesce(frequency >= needed, true)")
        .selectExpr("typo", "meant", unpivot_sql)
        .selectExpr("typo.name AS source", "meant", "in_typo", "explode(words) AS word")
    )


def _link_person_listings(person_listings: DataFrame) -> DataFrame:
    """Map each `listing` of a person who is listed more than once to their `first_listing`.

    Names are compared ignoring word order and initials. Listings with the same name are linked if
    they share a lawyer, a street address, a case or a lead case. Listings without an address are
    also linked if, in the same court, they have the same set of opponents or are both pro se. Each
    listing gets an edge to the first listing with the same match key, which avoids an all-pairs join.
    """
    words_sql = (
        r"sort_array(filter(split(spelling, ' '), word -> NOT word RLIKE r'^\p{L}$'))"
    )
    person_listings = person_listings.withColumn(
        "spelling",
        expr(f"if(size({words_sql}) > 1, array_join({words_sql}, ' '), spelling)"),
    )
    match_keys_sql = """concat(
        transform(array_except(coalesce(lawyers, array()), array(name, '')), l -> 'lawyer ' || l),
        array('case ' || ucid, 'case ' || lead_case_id),
        if(house != '', array('house ' || house), array(
            concat('opponents ', opponents, ' in ', court),
            if(array_contains(lawyers, name), 'pro se in ' || court, null))))"""
    all_match_keys = person_listings.selectExpr(
        "listing", "spelling", f"explode(array_compact({match_keys_sql})) AS clue"
    ).withColumn("digest", xxhash64("spelling", "clue"))
    # Most match keys occur once and link nothing. Filter by hash to avoid shuffling their text.
    duplicate_hashes = all_match_keys.groupBy("digest").count().filter("count > 1")
    candidate_keys, _ = split_by_key_membership(
        all_match_keys, duplicate_hashes, "digest"
    )
    match_keys = materialize(candidate_keys.drop("digest"))
    shared_keys = (
        match_keys.groupBy("spelling", "clue")
        .agg(expr("min(listing) AS target"), expr("count(*) AS listings"))
        .filter("listings > 1")
    )
    edges = skew_join(
        match_keys, shared_keys, ["spelling", "clue"], "inner", spread_by="listing"
    )
    components = connected_components(edges.selectExpr("listing AS source", "target"))
    first_listings = components.groupBy("component").agg(
        expr("min(node) AS first_listing")
    )
    labeled_nodes = skew_join(
        components, first_listings, ["component"], "inner", spread_by="node"
    )
    return labeled_nodes.selectExpr("node AS listing", "first_listing")
