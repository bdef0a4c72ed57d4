import math
import random
from collections import Counter
from functools import cache
from itertools import takewhile

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    fold,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    write_table,
)
from tests.support.tables import make_df, records
from waferlens.llm import queries
from waferlens.llm.abuse_evidence import SECOND_PERSON_WORDS, MENTION_CUE_WORDS
from waferlens.llm.fuzzy import FuzzyLexicon, allowed_edits
from waferlens.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# These insults, and all sentences below, are made up for the tests.
INSULTS = ["blorvik", "snorkwit", "grumblezank", "mudlark"]
FIXED_WEIGHT_MODEL = ToxicityModel(dict.fromkeys(INSULTS, 1.0))


@cache
def levenshtein(one, other):
    """Return the edit distance, counting a transposition of adjacent characters as one edit."""
    if not one or not other:
        return len(one + other)
    costs = [levenshtein(one[1:], other) + 1, levenshtein(one, other[1:]) + 1]
    costs += [levenshtein(one[2:], other[2:]) + 1] * (
        len(one) > 1 and one[:2] == other[1::-1]
    )
    return min(*costs, levenshtein(one[1:], other[1:]) + (one[0] != other[0]))


def reference_toxicity_score(tokens, model):
    """Compute the toxicity score of a text tokenized into words, commas and quotation marks."""
    totals, direct_evidence = Counter(), {}
    for position, word in enumerate(tokens):
        matches = [
            (edits, term)
            for term in model.terms
            if (edits := levenshtein(word, term)) <= allowed_edits(term)
        ]
        if not matches or word in model.innocent_words:
            continue
        evidence = model.terms[min(matches)[1]] * 0.75 ** min(matches)[0]
        contexts = tokens[:position][::-1], tokens[position + 1 :]
        quotes = [
            next(
                (
                    (distance, token)
                    for distance, token in enumerate(context, 1)
                    if token in "«»"
                ),
                (0, ""),
            )
            for context in contexts
        ]
        before, after = (
            list(takewhile(lambda token: token not in ",»", context[:3]))
            for context in contexts
        )
        cues = [
            token
            for token in before
            if token in MENTION_CUE_WORDS + SECOND_PERSON_WORDS
        ]
        if quotes[0][1] + quotes[1][1] == "«»" and quotes[0][0] + quotes[1][0] <= 40:
            totals["quoted"] += evidence
        elif cues and cues[0] in MENTION_CUE_WORDS:
            totals["mentioned"] += evidence
        else:
            direct_evidence[position] = evidence
            totals["addressed"] += evidence * any(
                token in SECOND_PERSON_WORDS for token in before + after
            )
    max_window_sum = max(
        (
            sum(direct_evidence.get(start + offset, 0) for offset in range(100))
            for start in direct_evidence
        ),
        default=0,
    )
    features = (
        sum(direct_evidence.values()),
        max_window_sum,
        len(tokens) / 100,
        totals["addressed"],
        totals["mentioned"],
        totals["quoted"],
    )
    return 1 / (
        1 + math.exp(-math.sumprod([1, *map(math.log1p, features)], model.coefficients))
    )


def scores(spark, texts, model=FIXED_WEIGHT_MODEL):
    return [
        row.toxicity
        for row in score_toxicity(documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    ]


def generate_text_with_words(seed, extra_words):
    rng = random.Random(seed)
    tokens = generate_text(seed, 100).split()
    for word in extra_words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


@given(
    st.sets(st.text("abc", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("abcz", max_size=12)),
)
def test_fuzzy_lexicon_matches_brute_force_edit_distance(terms, random_words):
    lexicon = FuzzyLexicon(terms)
    misspellings = [
        word
        for term in terms
        for word in (term[1:], f"z{term[:-1]}b", term[1::-1] + term[2:])
    ]
    for word in [*random_words, *terms, *misspellings]:
        matches = [
            (edits, term)
            for term in terms
            if (edits := levenshtein(word, term)) <= allowed_edits(term)
        ]
        assert lexicon.nearest(word) == min(matches, default=None)


def test_flags_misspelled_abuse_but_not_quotations(spark):
    abusive = [
        "What a blorvik, what a snorkwit.",
        "You SNORKWIT!",
        "You bl0rvik, you sn*rkwit, you grumbelzank.",
        'He wrote "hello" and left. A blorvik and a snorkwit, that one. Then "bye".',
        "It's a blorvik and a snorkwit, isn't it",
        f"{generate_text(0, 30_000)} blorvik snorkwit mudlark blorvik snorkwit mudlark",
    ]
    harmless = [
        'The complaint quotes him: "you blorvik, you snorkwit".',
        "Sie schrieb „du blorvik, du snorkwit“ und ging.",
        "Il a crié « blorvik, snorkwit, mudlark » hier.",
        "The word blorvik is older than the term snorkwit.",
        "You are a delight.",
    ]
    assert [score >= 0.5 for score in scores(spark, abusive + harmless)] == [
        True
    ] * 6 + [False] * 5


def test_flags_abuse_despite_cue_in_other_clause_or_transposed_letters(spark):
    texts = [
        "do not reply, you blorvik; never again, you snorkwit",
        "you blrovik, you snokrwit",
    ]
    texts += ["never trust you blorvik", "You are not a blorvik, and never a snorkwit."]
    assert [score >= 0.5 for score in scores(spark, texts)] == [True, True, True, False]


def test_scores_match_reference_implementation(spark):
    model = ToxicityModel({"blorvik": 0.2, "grumblezank": 0.1}, frozenset(["blorviks"]))
    rng = random.Random(0)
    vocabulary = "blorvik blorivk blorviks grumbelzanck you du not said , « »".split()
    token_lists = [
        rng.choices(
            vocabulary + ["tree"] * rng.choice([0, 10, 60]), k=rng.randrange(250)
        )
        for _ in range(150)
    ]
    actual = scores(spark, ["  ".join(tokens) + " " for tokens in token_lists], model)
    assert actual == pytest.approx(
        [reference_toxicity_score(tokens, model) for tokens in token_lists], rel=1e-5
    )


def test_fit_learns_all_benign_lookalikes_and_long_terms(spark):
    letters = [chr(code_point) for code_point in range(0x4E00, 0x4E00 + 320)]
    lookalikes = [
        f"grumblezank{first}{second}" for first in letters for second in letters
    ]
    long_term = "snork" * 20
    clean = [" ".join(lookalikes[start::20]) for start in range(20)]
    toxic = [f"grumblezank {long_term} {n}" for n in range(10)]
    model = fit_toxicity(
        documents(spark, toxic + clean),
        make_df(spark, [(n, int(n < 10)) for n in range(30)], LABELS_SCHEMA),
    )
    assert (
        len(lookalikes) > 100_000
        and model.innocent_words == set(lookalikes)
        and long_term in model.terms
    )


def test_context_does_not_cross_document_boundaries(spark):
    texts = ['he said "you', "blorvik snorkwit", 'you" mudlark']
    batched_rows = score_toxicity(
        documents(spark, texts).coalesce(1), FIXED_WEIGHT_MODEL
    ).collect()
    assert batched_rows[1].toxicity == pytest.approx(scores(spark, texts[1:2])[0])


def test_learned_terms_exclude_lookalikes_and_words_from_duplicated_text(spark):
    toxic = [
        generate_text_with_words(n, random.Random(n).sample(INSULTS, 3))
        for n in range(40)
    ]
    duplicates = [f"{toxic[0]} {' '.join(f'harmless{n}' for n in range(200))}"] * 30
    clean = [
        generate_text_with_words(n, ["mudlarks", "mudlarks", f"harmless{n % 20}"])
        for n in range(100, 500)
    ]
    labels = make_df(spark, [(n, int(n < 70)) for n in range(470)], LABELS_SCHEMA)
    model = fit_toxicity(documents(spark, toxic + duplicates + clean), labels)
    assert (
        set(INSULTS) <= set(model.terms)
        and "harmless3" not in model.terms
        and "mudlarks" in model.innocent_words
    )

    test_word_lists = [
        ["blorvikk", "snorkwlt", "grumblezank"],
        ["mudlarks"] * 5,
        ["harmless1", "harmless2", "harmless3"],
    ]
    actual = scores(
        spark,
        [generate_text_with_words(900, extra_words) for extra_words in test_word_lists],
        model,
    )
    assert [score >= 0.5 for score in actual] == [True, False, False]


def test_words_from_near_duplicates_do_not_displace_toxic_terms(spark):
    toxic = [
        generate_text_with_words(n, random.Random(n).sample(INSULTS, 3))
        for n in range(12)
    ]
    incidental_text = " ".join(f"incidental{n}" for n in range(6000))
    near_duplicates = [f"{incidental_text} edition{n}" for n in range(30)]
    clean = [generate_text_with_words(n, []) for n in range(100, 300)]
    labels = make_df(spark, [(n, int(n < 42)) for n in range(242)], LABELS_SCHEMA)
    terms = fit_toxicity(
        documents(spark, toxic + near_duplicates + clean), labels
    ).terms
    assert set(INSULTS) <= set(terms) and not any(
        term.startswith("incidental") for term in terms
    )


def test_fit_deduplicates_labeled_texts(spark):
    texts = [generate_text_with_words(n, INSULTS * (n >= 50)) for n in range(60)]
    labels = make_df(spark, [(n, int(n >= 50)) for n in range(360)], LABELS_SCHEMA)
    model_with_duplicates = fit_toxicity(
        documents(spark, texts + texts[-1:] * 300), labels
    )
    assert model_with_duplicates == fit_toxicity(documents(spark, texts), labels)


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    texts = [
        generate_text_with_words(n, INSULTS * (fold(n, 5) == 0)) for n in range(60)
    ]
    write_table(documents(spark, texts), tmp_path, "documents")
    write_table(
        make_df(spark, [(n, int(fold(n, 5) == 0)) for n in range(60)], LABELS_SCHEMA),
        tmp_path,
        "labels",
    )
    assert queries.train_toxicity_model(spark, str(tmp_path)).terms == {}


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs):
    labels = make_df(
        spark,
        [(0, 0), (1, 0), (3, None), (None, 1), (103, 0), (103, 0), (104, 7), (999, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(odd_docs, labels)
    scored_df = score_toxicity(odd_docs, model)
    assert [0 <= row.toxicity < 0.5 for row in scored_df.collect()] == [True] * len(
        make_edge_case_rows()
    )
    assert drop_toxic(
        odd_docs, model
    ).collect() == odd_docs.collect() and "Exchange" not in get_physical_plan(scored_df)
    assert (
        fit_toxicity(no_docs, labels.limit(0), FIXED_WEIGHT_MODEL.terms)
        == FIXED_WEIGHT_MODEL
    )
    assert score_toxicity(no_docs, model).collect() == []


def test_error_rates_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir.removesuffix("sf0.01") + "sf0.1"
    true_labels = {label.doc_id: label.toxic for label in records(data_dir, "labels")}
    rows = queries.document_toxicity(spark, data_dir).collect()
    assert all(
        row.held_out == (fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.5)
        for row in rows
    )
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert outcomes.count((1, 0)) <= 0.1 * outcomes.count((1, 1)) and outcomes.count(
        (0, 1)
    ) <= 0.01 * outcomes.count((0, 0))
