"""Where documents are cut to fit the context, against the tokenizer itself. The texts are made up for the test."""

import os

from unifeed.llm import queries


def test_bytes_that_fit_are_the_longest_prefix_of_whole_words(spark, tmp_path):
    from tokenizers import Tokenizer
    size = lambda t: len(Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).encode(t, add_special_tokens=False))
    long = "é word, " * 1500
    texts = [None, "", " \n", "two words ", long]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_token_counts(spark, str(tmp_path)).collect()}
    assert [found[i]["n_tokens"] for i in range(5)] == [size(t or "") for t in texts]
    assert [found[i]["over_limit"] for i in range(5)] == [False] * 4 + [True]
    assert [found[i]["bytes_that_fit"] for i in range(4)] == [0, 0, 0, 9]
    data, cut = long.encode(), found[4]["bytes_that_fit"]
    following = data.index(b" ", cut + 1)
    assert size(data[:cut].decode()) <= queries.TOKEN_LIMIT < size(data[:following].decode())
