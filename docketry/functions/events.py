"""Rule-based classification of docket entry text into events.

An entry starts with a document type, such as `ORDER` or `MOTION`, followed by one or more clauses.
Matching the type together with each clause distinguishes a motion to dismiss from the orders that
deny or grant it, even when one order rules on several motions. Routine entries match no rule and
produce no event.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import expr

from docketry.functions.text import literal

# Litigation stages, in procedural order.
STAGES = ("filing", "pleadings", "discovery", "summary_judgment", "pretrial", "trial")


class EventRule(NamedTuple):
    """A rule that classifies a docket entry as `event`.

    It matches when the entry starts with an `opens` phrase and a single clause contains both a
    `says` phrase and an `about` phrase. Phrases are lowercase and `|`-separated; an empty field
    matches anything. `stage` is the litigation stage the event implies, and `outcome` is set for
    events that can terminate a case. A rule whose `event` is None is an exclusion that prevents
    false positives in later rules.
    """

    event: str | None
    opens: str
    says: str = ""
    about: str = ""
    stage: str = "filing"
    outcome: str | None = None


_RULING_PREFIXES = "order|opinion|minute order|text order|final order|memorandum opinion|memorandum and"
_MOTION_PREFIXES = "motion|amended motion"
_CLERK_PREFIXES = f"file|case|civil case|{_RULING_PREFIXES}"
_GRANTED_PHRASES = "granting|granted"
_DENIED_PHRASES = "denying|denied|refusing"
_SUMMARY_JUDGMENT_PHRASES = "summary judgment|judgment without trial"
_DISCOVERY_PHRASES = "discovery|disclosure|to compel|deposition|protective order"
_PRETRIAL_PHRASES = "last pretrial|final pretrial"
_WITHDRAWAL_PHRASES = "withdrawing the suit|voluntary dismissal"
_DISMISSED_PHRASES = "dismissing|is dismissed|of dismissal"
_TERMINATION_PHRASES = "dismiss|ending all claims"
_SETTLEMENT_PHRASES = (
    "notice of settlement|reached a settlement|settlement reached|agreement reached"
    "|approving the agreed terms|approving settlement|approving the settlement|consent decree"
)

# Each clause uses the first matching rule, so specific rules must precede general ones.
CIVIL_EVENT_RULES = (
    EventRule("complaint", "complaint|petition"),
    EventRule("amended_complaint", "amended|first|second|third", "amended complaint"),
    EventRule("answer", "answer", stage="pleadings"),
    EventRule(
        "service", "summons|proof of service|proof that papers|waiver of service"
    ),
    EventRule("removal", "notice", "of removal|moving the suit here"),
    EventRule("withdrawal", "notice", _WITHDRAWAL_PHRASES, outcome="withdrawn"),
    EventRule("settlement_talks", "notice of settlement conference"),
    EventRule(
        "settlement_talks", "minute", "no agreement|no settlement|not settle|impasse"
    ),
    EventRule(
        "settlement",
        f"notice|minute|{_RULING_PREFIXES}",
        _SETTLEMENT_PHRASES,
        outcome="settled",
    ),
    EventRule(
        "stipulated_dismissal", "stipulation", _TERMINATION_PHRASES, outcome="settled"
    ),
    EventRule(
        None,
        f"{_MOTION_PREFIXES}|{_RULING_PREFIXES}",
        "extension of time|more time to|leave to file",
    ),
    EventRule("motion_to_dismiss", _MOTION_PREFIXES, "to dismiss", stage="pleadings"),
    EventRule(
        "summary_judgment_motion",
        _MOTION_PREFIXES,
        _SUMMARY_JUDGMENT_PHRASES,
        stage="summary_judgment",
    ),
    EventRule(
        "dismissal_denied", _RULING_PREFIXES, _DENIED_PHRASES, "to dismiss", "pleadings"
    ),
    EventRule(
        "summary_judgment_denied",
        _RULING_PREFIXES,
        _DENIED_PHRASES,
        _SUMMARY_JUDGMENT_PHRASES,
        "summary_judgment",
    ),
    EventRule(None, _RULING_PREFIXES, _DENIED_PHRASES),
    EventRule(
        "dismissal_granted",
        _RULING_PREFIXES,
        _GRANTED_PHRASES,
        "to dismiss",
        "pleadings",
        "dismissed",
    ),
    EventRule(
        "court_dismissal", _RULING_PREFIXES, _DISMISSED_PHRASES, outcome="dismissed"
    ),
    EventRule(
        "summary_judgment",
        _RULING_PREFIXES,
        _GRANTED_PHRASES,
        _SUMMARY_JUDGMENT_PHRASES,
        "summary_judgment",
        "decided",
    ),
    EventRule(
        "remand", _RULING_PREFIXES, "remand|sending the suit back", outcome="moved"
    ),
    EventRule(
        "transfer",
        _CLERK_PREFIXES,
        "transferred|transferring|to another district",
        outcome="moved",
    ),
    EventRule("verdict", "verdict|jury verdict", stage="trial", outcome="decided"),
    EventRule(
        "judgment", "judgment|final judgment|default judgment", outcome="decided"
    ),
    EventRule(
        "closure", _CLERK_PREFIXES, "closing the|marked as ended|case terminated"
    ),
    EventRule("scheduling", "scheduling order|order laying down the timetable"),
    EventRule(
        "discovery_dispute",
        f"{_MOTION_PREFIXES}|{_RULING_PREFIXES}",
        _DISCOVERY_PHRASES,
        stage="discovery",
    ),
    EventRule(
        "final_pretrial",
        f"minute|{_RULING_PREFIXES}",
        _PRETRIAL_PHRASES,
        stage="pretrial",
    ),
    EventRule(
        "trial_lists", "list of witnesses|witness list|exhibit list", stage="pretrial"
    ),
    EventRule("recommendation", "recommendation|report and recommendation"),
)

# Events that dismiss claims, either by court order or voluntarily.
DISMISSAL_EVENTS = (
    "dismissal_granted",
    "court_dismissal",
    "stipulated_dismissal",
    "withdrawal",
)

# Optional qualifiers before the document type that describe who filed it and how.
_QUALIFIERS = (
    r"^(?:(?:agreed|consent|corrected|cross|defendants?|emergency|joint|plaintiffs?|renewed"
    r"|unopposed|\S+(?:['’]s|s['’]))[ -]){1,4}"
)
# Split clauses at semicolons, before a ruling verb such as "granting" (unless it describes an
# earlier order), and after "granted" or "denied".
_CLAUSE_DELIMITER = (
    r";|(?<!order) (?=granting|denying|refusing|dismissing|with(?:out)? leave)"
    r"| (?<=granted |denied )(?!in part)"
)


def match_event_rules(
    texts_col: str, rules: Sequence[EventRule] = CIVIL_EVENT_RULES
) -> Column:
    """Map each text in an array column to the zero-based index of its event rule, or null.

    When several clauses match, events that can terminate the case take priority, and ties are
    broken by rule order.
    """
    ranks = [i if rule.outcome else i + len(rules) for i, rule in enumerate(rules)]
    when_branches = " ".join(
        f"WHEN {_build_rule_condition(rule)} THEN {rank if rule.event else 'null'}"
        for rule, rank in zip(rules, ranks)
    )
    normalized_text = (
        r"trim(regexp_replace(lower(text), r'[\s\h]{2,}|[\s\h&&[^ ]]', ' '))"
    )
    stripped_texts = f"transform({texts_col}, text -> regexp_replace({normalized_text}, {literal(_QUALIFIERS)}, ''))"
    clause_ranks = f"transform(split(text, {literal(_CLAUSE_DELIMITER)}), clause -> CASE {when_branches} END)"
    return expr(
        f"transform({stripped_texts}, text -> array_min({clause_ranks}) % {len(rules)})"
    )


def _build_rule_condition(rule: EventRule) -> str:
    contains_template = "contains(clause, {})"
    predicates = (
        ("startswith(text, {})", rule.opens),
        (contains_template, rule.says),
        (contains_template, rule.about),
    )
    return " AND ".join(
        "("
        + " OR ".join(template.format(literal(phrase)) for phrase in phrases.split("|"))
        + ")"
        for template, phrases in predicates
        if phrases
    )
