import numpy as np

from opslake.llm import language

#: Two made-up languages that differ in their endings.
WORDS = {"aa": ["tharo", "miro", "kelno", "sarto"], "bb": ["therix", "mirex", "kelnax", "sartux"]}


def text_of(lang, seed, words=40):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], words))


def test_gradients_equal_differences():
    network = language.ByteGru(["a", "b", "c"], hidden=3)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    random = np.random.default_rng(0)
    codes, labels = random.integers(97, 110, (7, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        found = network.position_probabilities(codes)
        return -np.log(found[:, labels, np.arange(5)]).mean()

    for name, gradient in network.gradients(codes, labels).items():
        weights = network.weights[name].reshape(-1)
        for i in np.argsort(-abs(gradient.reshape(-1)))[:4]:
            before, step = weights[i], 1e-2
            weights[i] = before + step
            above = loss()
            weights[i] = before - step
            below = loss()
            weights[i] = before
            assert abs((above - below) / (2 * step) - gradient.reshape(-1)[i]) < 2e-3


def test_held_out_texts_and_odd_rows(spark):
    rows = [(i, text_of(lang, i), lang, 0.5) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (900, "unlabelled", None, 0.5), (901, None, "aa", 0.5)], "doc_id long, text string, lang string, score double")
    network = language.train(language.training_passages(docs, docs.doc_id >= 0))
    fresh = [(1, text_of("aa", 501)), (2, text_of("bb", 502, 20000)), (3, None), (4, ""), (5, "12 $ …"), (2, text_of("bb", 502))]
    found = language.identify(spark.createDataFrame([(i, t, "x") for i, t in fresh], "doc_id long, text string, lang_pred string"), network).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "aa"), (2, "bb"), (2, "bb"), (3, "und"), (4, "und"), (5, "und")]
    assert all(0 <= r.score <= 1 and (r.score > 0.5) == (r.lang_pred != "und") for r in found)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    network = language.train(language.training_passages(docs, docs.doc_id >= 0))
    assert [r.lang_pred for r in language.identify(docs, network).collect()] == ["und"]
