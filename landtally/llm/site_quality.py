"""Score document quality from text and site-level priors, using hierarchical empirical Bayes.

A classifier predicts each defect's probability for each document. These are aggregated by host and by host section to
estimate local defect rates: a section's rate is shrunk towards its host's, and a host's towards the corpus rate. The
shrinkage is estimated from the between-group variance, so a site with few documents stays near the average while a
large low-quality one does not. The section's leave-one-out rate is the prior that the document's own evidence updates.
"""

import math
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from landtally.functions.sql import Sql, double
from landtally.llm.frames import (
    Columns,
    select_keyed_texts,
    map_texts,
    exclude_by_row_key,
)
from landtally.llm.text_classifier import Classifier
from landtally.operators.frames import with_columns, named_columns
from landtally.operators.skew import lookup_join
from landtally.workspace import checkpoint

# Skips an optional scheme, then captures the host and the first directory of the path.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:www[.])?([^/?#]*)(?:/([^/?#]*)/)?"
# Bounds on the prior weight (a document pseudo-count), reached at maximum and minimum between-group variance.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e9
# Clamp the prior so that a site's history can never make a document's own text irrelevant.
_MAX_PRIOR = 0.999


def _classify(classifier: Broadcast, batch: pa.RecordBatch) -> Columns:
    return {
        f"log_odds_{i}": log_odds
        for i, log_odds in enumerate(classifier.value.log_odds(batch["text"]))
    }


def _estimate_prior_weights(groups: DataFrame, parent_rates: list[Sql]) -> list[float]:
    """Estimate the weight of each defect's parent rate, as a document pseudo-count, by the method of moments.

    In a beta-binomial model, the intraclass correlation is ``1 / (weight + 1)``. It is estimated from pairwise products
    of deviations, weighting each group by its size rather than by its number of pairs.
    """
    correlation_exprs = []
    for i, rate in enumerate(parent_rates):
        squared_deviations = (
            f"squares_{i} - 2 * {rate} * flawed_{i} + members * pow({rate}, 2)"
        )
        cross_products = (
            f"pow(flawed_{i} - members * {rate}, 2) - ({squared_deviations})"
        )
        correlation_exprs.append(
            f"try_divide(sum(({cross_products}) / members), sum((members - 1) * {rate} * (1 - {rate})))"
        )
    correlations = groups.selectExpr(*correlation_exprs).first()
    return [
        max(1 / max(correlation or 0, 1 / _STRONGEST_PRIOR) - 1, _WEAKEST_PRIOR)
        for correlation in correlations
    ]


def with_site_priors(scored: DataFrame, num_defects: int) -> DataFrame:
    """Add ``host_rate_<i>`` and ``prior_<i>`` to rows with ``host``, ``section`` and a ``chance_<i>`` per defect."""
    defect_ids = range(num_defects)
    moments = {"members": "count(*)"}
    for i in defect_ids:
        moments |= {
            f"flawed_{i}": f"sum(chance_{i})",
            f"squares_{i}": f"sum(chance_{i} * chance_{i})",
        }
    sections = checkpoint(
        scored.groupBy("host", "section").agg(*named_columns(**moments))
    )
    hosts = checkpoint(
        sections.groupBy("host").agg(
            *named_columns(**{name: f"sum({name})" for name in moments})
        )
    )
    corpus_rates = hosts.selectExpr(
        *(
            f"coalesce((sum(flawed_{i}) + 0.5) / (sum(members) + 5), 0)"
            for i in defect_ids
        )
    ).first()
    host_weights = _estimate_prior_weights(
        hosts, [double(rate) for rate in corpus_rates]
    )

    def host_rate_expr(i: int, excluded_docs: Sql, excluded_defects: Sql) -> Sql:
        """Return SQL for the host's posterior rate of defect ``i``, leaving out the given document and defect counts."""
        weight = double(host_weights[i])
        smoothed_count = f"host_flawed_{i} - {excluded_defects} + {weight} * {double(corpus_rates[i])}"
        return f"(({smoothed_count}) / (host_members - {excluded_docs} + {weight}))"

    host_moments = hosts.withColumnsRenamed({name: f"host_{name}" for name in moments})
    sections = checkpoint(lookup_join(sections, host_moments, ["host"]))
    section_weights = _estimate_prior_weights(
        sections, [host_rate_expr(i, "0", "0") for i in defect_ids]
    )
    rows = lookup_join(scored, sections, ["host", "section"])
    rows = with_columns(
        rows,
        **{f"host_rate_{i}": host_rate_expr(i, "1", f"chance_{i}") for i in defect_ids},
    )
    priors = {
        f"prior_{i}": f"(flawed_{i} - chance_{i} + {weight} * host_rate_{i}) / (members - 1 + {weight})"
        for i, weight in enumerate(map(double, section_weights))
    }
    return with_columns(rows, **priors).drop(
        *moments, *(f"host_{name}" for name in moments)
    )


def assess_quality(
    documents: DataFrame,
    classifier: Classifier,
    url_expr: Sql,
    reject_above: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``section``, ``score``, ``kept``, ``row_key`` and one struct per defect.

    ``url_expr`` is a SQL expression for the document's URL, with or without a scheme. Each defect struct holds the
    probability from the ``text`` alone, the ``host`` and ``section`` rates, and the ``posterior``. ``score`` is the
    probability of having no defects. A document is kept unless a posterior is strictly greater than ``reject_above``.

    Null URLs are grouped under a single empty host. Null and empty texts are classified like any other text.
    """
    defect_ids = range(len(classifier.defects))
    normalised_url = f"lower(coalesce(CAST({url_expr} AS STRING), ''))"
    site_columns = [
        f"regexp_extract({normalised_url}, r'{_URL_PATTERN}', {group}) AS {name}"
        for group, name in ((1, "host"), (2, "section"))
    ]
    schema = "doc_id bigint, row_key string, host string, section string"
    schema += "".join(f", log_odds_{i} double" for i in defect_ids)
    classify_batch = partial(
        _classify, documents.sparkSession.sparkContext.broadcast(classifier)
    )
    scored = checkpoint(
        map_texts(select_keyed_texts(documents, *site_columns), classify_batch, schema)
    )
    scored = with_columns(
        scored, **{f"chance_{i}": f"1 / (1 + exp(-log_odds_{i}))" for i in defect_ids}
    )

    posteriors, defect_structs = {}, []
    for i, (name, base_rate) in enumerate(
        zip(classifier.defects, classifier.lexicon.base_rates)
    ):
        # Subtracting the training set's prior log-odds turns the classifier output into a log-likelihood ratio.
        log_likelihood_ratio = (
            f"log_odds_{i} - {double(math.log(base_rate / (1 - base_rate)))}"
        )
        prior = f"least(greatest(prior_{i}, 1 - {_MAX_PRIOR}), {_MAX_PRIOR})"
        posteriors[f"posterior_{i}"] = (
            f"1 / (1 + exp(-({log_likelihood_ratio})) * (1 - {prior}) / {prior})"
        )
        fields = f"chance_{i} AS text, host_rate_{i} AS host, prior_{i} AS section, posterior_{i} AS posterior"
        defect_structs.append(f"struct({fields}) AS `{name}`")
    return with_columns(
        with_site_priors(scored, len(defect_ids)), **posteriors
    ).selectExpr(
        "doc_id",
        "host",
        "section",
        f"{' * '.join(f'(1 - {posterior})' for posterior in posteriors)} AS score",
        f"{' AND '.join(f'{posterior} <= {reject_above}' for posterior in posteriors)} AS kept",
        "row_key",
        *defect_structs,
    )


def drop_rejected(
    documents: DataFrame,
    classifier: Classifier,
    url_expr: Sql,
    reject_above: float = 0.5,
) -> DataFrame:
    """Filter out the documents rejected by ``assess_quality``, preserving all input columns."""
    return exclude_by_row_key(
        documents,
        assess_quality(documents, classifier, url_expr, reject_above).where("NOT kept"),
    )
