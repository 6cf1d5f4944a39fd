from tillroll.llm.__main__ import main
from tillroll.sources import tables


def test_second_run_reads_all_token_counts_from_cache(
    spark, data_root, tokenizer_dir, tmp_path
):
    for expected_hits in (0, 200):
        main(
            [
                "token_counts",
                f"{data_root}/sf0.001",
                f"{tmp_path}/counts",
                "--cache",
                f"{tmp_path}/cache",
            ]
        )
        assert (
            tables.read_table(spark, f"{tmp_path}/counts").filter("cache_hit").count()
            == expected_hits
        )
