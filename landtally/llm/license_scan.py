"""License notice detection using an exact set-containment join in pure Spark SQL.

Each text is split into **blocks** at blank lines and at line breaks that end a sentence, so wrapped sentences stay
intact. A block's **tokens** are its word bigrams. A block matches a template if it contains a given fraction of the
template's distinct tokens, including the required ones that identify the license. Tokens that appear in no template
cannot contribute to a match and are dropped early. The rest are ranked by ascending corpus frequency, and three filters
from Xiao et al., "Efficient similarity joins for near duplicate detection" (2008), prune the join without false
negatives. If a template requires an overlap of ``k`` of its ``n`` tokens:

* **length filter**: the block has at least ``k`` template tokens;
* **prefix filter**: it contains one of the template's ``n - k + 1`` rarest tokens;
* **positional filter**: at least ``k`` of the block's tokens remain, counting from the first shared token.
"""

import math
import re
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    concat,
    explode,
    get,
    lit,
    lower,
    replace,
    split,
    transform,
    when,
)

from landtally.functions.sql import Sql, quote
from landtally.llm.frames import stored, select_texts
from landtally.llm.license_notices import (
    LICENSE_OVERRIDES,
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
)
from landtally.operators.frames import with_columns, create_literal_df, named_columns

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[\x09\x0D\x20#*/]*\n))"
# The only non-ASCII characters that `lower` maps to ASCII letters.
_NON_ASCII_CAPITALS = ("\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}", "\N{KELVIN SIGN}")
# Templates are embedded in the query plan and broadcast, so their size is capped.
_MAX_TEMPLATE_WORDS = 100_000


def _split_words(text: str) -> list[str]:
    words = [word for word in re.split(_SEPARATOR_PATTERN, text.lower()) if word]
    if not words or not text.isascii():
        raise ValueError(
            f"a phrase or template must be ASCII and have a word: {text!r}"
        )
    return words


def _extract_bigrams(*wordings: str) -> set[str]:
    return {
        " ".join(pair) for text in wordings for pair in pairwise(_split_words(text))
    }


def _array_literal(words: Iterable[str]) -> Sql:
    return f"array({', '.join(map(quote, words))})"


def _phrase_occurrences(phrases: Mapping[str, str]) -> Sql:
    """Build a SQL expression for the ``label`` and starting ``word`` index of every phrase occurrence.

    A text is only searched for a phrase if it contains all of the phrase's words.
    """
    phrase_exprs = []
    for phrase, label in phrases.items():
        phrase_words = _split_words(phrase)
        has_all_words = " AND ".join(
            f"array_contains(words, {quote(word)})" for word in phrase_words
        )
        is_match = f"word = {quote(phrase_words[0])} AND slice(words, at + 1, {len(phrase_words)}) = {_array_literal(phrase_words)}"
        matches_expr = f"transform(words, (word, at) -> IF({is_match}, struct({quote(label)} AS label, at AS word), NULL))"
        phrase_exprs.append(
            f"IF({has_all_words}, array_compact({matches_expr}), array())"
        )
    return f"concat({', '.join(phrase_exprs)})"


def _scan_blocks(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: list[str]
) -> DataFrame:
    """Extract each row's phrase matches and each block's distinct in-vocabulary tokens in a single pass."""
    text = coalesce("text", lit(""))
    for capital in _NON_ASCII_CAPITALS:
        text = replace(text, lit(capital), lit("\N{REPLACEMENT CHARACTER}"))

    def tokenize(block: Column) -> Column:
        return array_remove(split(block, _SEPARATOR_PATTERN), "")

    def extract_known_bigrams(words: Column) -> Column:
        first_words = sorted({token.split()[0] for token in vocabulary})
        bigrams = transform(
            words,
            lambda word, i: when(
                word.isin(first_words), concat(word, lit(" "), get(words, i + 1))
            ),
        )
        return array_distinct(F.filter(bigrams, lambda bigram: bigram.isin(vocabulary)))

    # Wrapping an expression in a generator (explode) stops Catalyst from re-evaluating it at every reference.
    tokenized = select_texts(documents).select(
        "doc_id",
        explode(
            array(transform(split(lower(text), _BLOCK_END_PATTERN), tokenize))
        ).alias("all_blocks"),
    )
    with_bigrams = tokenized.select(
        "*",
        explode(array(transform("all_blocks", extract_known_bigrams))).alias("blocks"),
    )
    with_words = with_columns(with_bigrams, words="flatten(all_blocks)")
    return with_words.selectExpr(
        "monotonically_increasing_id() AS row",
        "doc_id",
        "CAST(size(words) AS BIGINT) AS n_words",
        f"{_phrase_occurrences(phrases)} AS phrases",
        "blocks",
    )


def _template_prefixes(
    blocks: DataFrame,
    templates: Mapping[str, str],
    rank: Mapping[str, int],
    threshold: Fraction,
) -> DataFrame:
    """Return one row per ``token`` in each template's prefix.

    Each row includes the template's tokens (``wanted``), required tokens (``deciding``) and minimum overlap (``needed``).
    """

    def to_rank_array(tokens: set[str]) -> Sql:
        return f"CAST(array({', '.join(map(str, sorted(map(rank.get, tokens))))}) AS array<int>)"

    rows = [
        {
            "label": quote(label),
            "wanted": to_rank_array(_extract_bigrams(template)),
            "deciding": to_rank_array(
                _extract_bigrams(*re.findall(r"\[(.+?)\]", template))
            ),
            "needed": str(math.ceil(threshold * len(_extract_bigrams(template)))),
        }
        for template, label in templates.items()
    ]
    prefix_expr = "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (template_position, token)"
    return create_literal_df(blocks.sparkSession, rows).selectExpr("*", prefix_expr)


def _match_blocks_to_templates(
    rows: DataFrame,
    templates: Mapping[str, str],
    vocabulary: list[str],
    share: Fraction,
) -> DataFrame:
    """Return the ``row`` and ``notice`` of every match.

    Each candidate pair is verified only at its first shared token, which avoids duplicates.
    """
    blocks = rows.selectExpr("row", "posexplode(blocks) AS (block, words)")
    token_counts = dict(
        blocks.selectExpr("explode(words) AS word").groupBy("word").count().collect()
    )
    sorted_tokens = sorted(
        vocabulary, key=lambda token: (token_counts.get(token, 0), token)
    )
    prefixes = _template_prefixes(
        blocks,
        templates,
        {token: rank for rank, token in enumerate(sorted_tokens)},
        share,
    )

    min_overlap = min(
        math.ceil(share * len(_extract_bigrams(template))) for template in templates
    )
    # Search the most frequent tokens first, since they account for nearly all lookups.
    rank_expr = f"CAST({len(sorted_tokens)} - array_position({_array_literal(sorted_tokens[::-1])}, word) AS INT)"
    ranked = with_columns(
        blocks.where(f"size(words) >= {min_overlap}"),
        tokens=f"sort_array(transform(words, word -> {rank_expr}))",
    )
    candidates = (
        ranked.selectExpr(
            "row", "block", "tokens", "posexplode(tokens) AS (position, token)"
        )
        .join(broadcast(prefixes), "token")
        .where("size(tokens) - position >= needed")
        .where(
            "NOT arrays_overlap(slice(tokens, 1, position), slice(wanted, 1, template_position))"
        )
    )
    with_overlap = with_columns(
        candidates, shared="size(array_intersect(tokens, wanted))"
    )
    verified = with_overlap.where(
        "shared >= needed AND size(array_except(deciding, tokens)) = 0"
    )
    return verified.selectExpr(
        "row", "struct(block, label, shared / size(wanted) AS containment) AS notice"
    )


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    overrides: Mapping[str, str] = LICENSE_OVERRIDES,
) -> DataFrame:
    """Scan documents for licenses and return ``doc_id``, ``n_words``, ``phrases`` and ``notices`` for each row.

    ``templates`` and ``phrases`` map ASCII text to a label. ``overrides`` maps a label to the label it suppresses
    within the same block.

    The ``notices`` column lists the ``block`` index, ``label`` and ``containment`` of every block that contains at
    least ``threshold`` (inclusive) of a template's word bigrams, including all those in square brackets. The
    ``phrases`` column lists the ``label`` and zero-based starting ``word`` index of every exact phrase match.

    Words are runs of letters, digits and non-ASCII characters, matched case-insensitively. A null or empty text yields
    zero words and empty arrays.
    """
    words = [word for text in (*templates, *phrases) for word in _split_words(text)]
    if (
        not templates
        or not phrases
        or len(words) > _MAX_TEMPLATE_WORDS
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            f"give templates and phrases of up to {_MAX_TEMPLATE_WORDS} words and a threshold in (0, 1]"
        )
    if not all(map(_extract_bigrams, templates)):
        raise ValueError("a template must have two or more words")
    vocabulary = sorted(_extract_bigrams(*templates))
    scanned = stored(_scan_blocks(documents, phrases, vocabulary), "license-blocks")
    matches = _match_blocks_to_templates(
        scanned, templates, vocabulary, Fraction(threshold).limit_denominator(10_000)
    )
    notices = matches.groupBy("row").agg(
        *named_columns(notices="array_sort(collect_list(notice))")
    )
    override_rules = _array_literal(
        f"{restrictive} {permissive}" for restrictive, permissive in overrides.items()
    )
    is_overridden = f"rival.block = notice.block AND array_contains({override_rules}, concat(rival.label, ' ', notice.label))"
    resolved_notices = with_columns(
        notices,
        notices=f"filter(notices, notice -> NOT exists(notices, rival -> {is_overridden}))",
    )
    return scanned.join(resolved_notices, "row", "left").selectExpr(
        "doc_id", "n_words", "phrases", "coalesce(notices, array()) AS notices"
    )
