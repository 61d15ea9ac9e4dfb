import os

import corpus_pipeline


def test_all_stages(spark):
    out = corpus_pipeline.run(spark, os.environ["TEST_DATA_DIR"] + "/sf0.01")
    assert out.columns == ["doc_id", "ids"] and 300 < out.count() < 1000
