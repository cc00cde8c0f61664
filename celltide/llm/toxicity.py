"""Document toxicity scoring based on the clauses matched by the toxicity grammar.

Labels are used to learn additional weighted insult terms, in any language in the corpus, and to
calibrate the mapping from a document's clause weights to a probability.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from celltide.llm.arrays import distinct, flatten_non_empty, slice_by_bytes
from celltide.llm.frames import (
    SLICE_BYTES,
    Columns,
    doc_id,
    map_slices,
    sample_by_id,
    store,
    materialize_with_metrics,
    text_or_empty,
)
from celltide.llm.toxicity_grammar import (
    CLASS_TOKENS,
    Symbol,
    built_in_classes,
    compile_grammar,
)
from celltide.llm.transducers import ArcTable

STEM_LENGTHS = (4, 5, 6)
# Lift (toxic rate / clean rate) a term needs to count as an insult, and to reach full strength.
LEAST_LIFT, FULL_LIFT = 8, 100
# Default log-odds coefficients: the intercept, then one per column of ``ToxicityModel.evidence``.
PRIOR_COEFFICIENTS = (-3.0, 2.0, 2.0, 0.3)
PRIOR_VARIANCE = 10

_NON_WORD_PATTERN = r"[^\pL\pM\pN' ]"


@dataclass(frozen=True)
class ToxicityModel:
    """The toxicity grammar and its lexicon. The defaults give the built-in, untrained model."""

    classes: dict[str, int] = field(default_factory=built_in_classes)
    # Maps each term to its strength (at most 1). A term is a stem, or a word plus a trailing space.
    insults: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    grammar: ArcTable = field(default_factory=compile_grammar)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return three features per text: max clause weight, total weight and total per 100 tokens.

        The last two are log-scaled.
        """
        tokens, doc_indices = _tokenize(texts)
        symbols, strengths = self._read(tokens)
        ends = np.flatnonzero(
            (symbols == Symbol.CLAUSE_END) | (symbols == Symbol.LINE_END)
        )
        starts = np.concatenate([[0], ends[:-1] + 1])
        clause_weights = np.add.reduceat(
            self.grammar.weigh(symbols) * strengths, starts
        )

        max_weight = np.zeros(len(texts))
        total_weight = np.bincount(doc_indices[ends], clause_weights)
        np.maximum.at(max_weight, doc_indices[ends], clause_weights)
        return np.column_stack(
            [
                max_weight,
                *np.log1p(
                    [total_weight, 100 * total_weight / np.bincount(doc_indices)]
                ),
            ]
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        intercept, *weights = self.coefficients
        return _sigmoid(intercept + self.evidence(texts) @ weights)

    def _read(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's symbol and arc weight multiplier, using the longest matching term."""
        vocab, word_ids = distinct(tokens)
        symbols = _lookup(self.classes, vocab, Symbol.WORD)
        strengths = 0
        stems = [pc.utf8_slice_codeunits(vocab, 0, length) for length in STEM_LENGTHS]
        for terms in [*stems, pc.binary_join_element_wise(vocab, " ", "")]:
            strengths = _lookup(self.insults, terms, strengths)
        # Learned insults only override rude or unknown words, not classes such as pronouns or verbs.
        is_learned = (strengths > 0) & np.isin(symbols, [Symbol.WORD, Symbol.RUDE])
        symbols[is_learned] = Symbol.INSULT
        return symbols[word_ids], np.where(is_learned, strengths, 1)[word_ids]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit on at most ``max_examples`` labelled documents, learning at most ``max_terms`` insults.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are
    ignored, and conflicting labels resolve to toxic. Documents are deduplicated by id. If there
    are no training examples, the built-in model is returned.
    """
    valid_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = F.broadcast(sample_by_id(valid_labels, max_examples, seed))
    labelled_docs = docs.select(doc_id(), text_or_empty()).join(
        sampled_labels, "doc_id"
    )
    examples = labelled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = store(examples, "toxicity-examples")

    model = ToxicityModel(insults=_learn_insults(examples, max_terms))
    return replace(model, coefficients=_calibrate(model, examples))


def toxicity_score(model: ToxicityModel) -> Column:
    """Return the probability that a document is toxic, based only on its full ``text``.

    Null or empty text gets the same score as any text with no matched clause.
    """

    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = [
            model.score(chunk) for chunk in slice_by_bytes(texts, texts, SLICE_BYTES)
        ]
        return pa.array(np.concatenate([[], *scores]))

    return toxicity(text_or_empty())


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` for every row, including those with duplicate or null ids."""
    return docs.select(doc_id(), toxicity_score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Preserves all columns and does not shuffle."""
    return docs.filter(toxicity_score(model) < threshold)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split into lowercase words and single non-word characters, ending each text with a newline."""
    terminated = pc.binary_join_element_wise(
        pc.utf8_lower(texts.cast(pa.string())), "\n", ""
    )
    normalized = pc.replace_substring(
        terminated, "\N{RIGHT SINGLE QUOTATION MARK}", "'"
    )
    padded = pc.replace_substring_regex(normalized, _NON_WORD_PATTERN, r" \0 ")
    tokens, doc_indices = flatten_non_empty(pc.split_pattern(padded, " "))
    return pc.ascii_trim(tokens, "'"), doc_indices


def _lookup(
    table: Mapping[str, float], keys: pa.Array, default: np.ndarray | int
) -> np.ndarray:
    indices = np.asarray(
        pc.index_in(keys, pa.array(list(table), pa.string())).fill_null(-1)
    )
    return np.where(indices < 0, default, np.array([*table.values(), 0])[indices])


def _learn_insults(examples: DataFrame, max_terms: int) -> dict[str, float]:
    """Return the strengths of words and stems that are overrepresented in toxic documents.

    A term must pass a likelihood-ratio test, corrected for multiple comparisons across the whole
    vocabulary. Built-in rude words are already likely insults and are exempt from this test.
    """
    contexts = map_slices(
        examples, _word_uses, "word string, context string, clean long"
    )
    word_counts = contexts.groupBy("word").agg(
        F.count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    word_counts, totals = materialize_with_metrics(
        word_counts,
        "word-uses",
        words=F.count("*"),
        toxic=F.sum("toxic"),
        clean=F.sum("clean"),
    )
    if not totals.toxic or not totals.clean:
        return {}

    stems = (
        F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEM_LENGTHS
    )
    term = F.explode(F.array_compact(F.array(F.concat("word", F.lit(" ")), *stems)))
    term_counts = word_counts.withColumn("term", term).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )

    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = toxic / (toxic + clean)
    base_rate = totals.toxic / (totals.toxic + totals.clean)
    lift = (toxic / totals.toxic) / ((clean + 0.5) / totals.clean)
    llr = toxic * F.log(toxic_rate / base_rate) + F.zeroifnull(
        clean * F.log((1 - toxic_rate) / (1 - base_rate))
    )
    is_rude = F.col("term").isin(
        [f"{word} " for word in CLASS_TOKENS[Symbol.RUDE].split()]
    )
    candidates = term_counts.filter(
        (lift >= LEAST_LIFT) & (is_rude | (llr > math.log(totals.words)))
    )
    top_terms = candidates.orderBy(llr.desc(), "term").limit(max_terms)
    rows = top_terms.select(
        "term", "toxic", F.least(F.log(float(FULL_LIFT), lift), F.lit(1))
    ).collect()

    # Drop stems with the same support as a longer term: they would overgeneralize for no gain.
    support = {term: count for term, count, _ in rows}
    redundant_stems = {
        term[:n]
        for term, count in support.items()
        for n in STEM_LENGTHS
        if n < len(term) and support.get(term[:n]) == count
    }
    return {term: strength for term, _, strength in rows if term not in redundant_stems}


def _word_uses(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Yield each word's clean document count and its adjacent tokens in each toxic document.

    Counting distinct contexts instead of documents prevents duplicates of one toxic text from
    turning all of its rare words into insults.
    """
    tokens, doc_indices = _tokenize(batch["text"])
    vocab, word_ids = distinct(tokens)
    _, first_indices = np.unique(doc_indices * len(vocab) + word_ids, return_index=True)
    first_indices = first_indices[
        np.asarray(pc.match_substring_regex(vocab, r"\pL"))[word_ids[first_indices]]
    ]
    is_toxic = np.asarray(batch["toxic"])[doc_indices[first_indices]]

    clean_word_ids, counts = np.unique(
        word_ids[first_indices[~is_toxic]], return_counts=True
    )
    yield {
        "word": vocab.take(clean_word_ids),
        "context": pa.nulls(len(clean_word_ids)),
        "clean": counts,
    }
    toxic_indices = first_indices[is_toxic]
    prev_tokens = tokens.take((toxic_indices - 1) % len(tokens))
    next_tokens = tokens.take(toxic_indices + 1)
    context = pc.binary_join_element_wise(prev_tokens, next_tokens, " ")
    yield {
        "word": tokens.take(toxic_indices),
        "context": context,
        "clean": np.zeros_like(toxic_indices),
    }


def _calibrate(model: ToxicityModel, examples: DataFrame) -> tuple[float, ...]:
    def extract_features(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield {
            "evidence": model.evidence(batch["text"]).tolist(),
            "toxic": batch["toxic"],
        }

    features_df = map_slices(
        examples, extract_features, "evidence array<double>, toxic boolean"
    )
    rows = sorted(features_df.collect())
    if len({toxic for _, toxic in rows}) < 2:
        return model.coefficients
    features = np.array([[1, *evidence] for evidence, _ in rows])
    return _fit_logistic(features, np.array([toxic for _, toxic in rows], float))


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps.

    Uses a Gaussian prior centered on ``PRIOR_COEFFICIENTS``.
    """
    prior = coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(200):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (probs - labels) + (coefficients - prior) / PRIOR_VARIANCE
        )
        hessian = (features.T * (probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)) / PRIOR_VARIANCE, gradient)
        coefficients = coefficients - step / (1 + np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
