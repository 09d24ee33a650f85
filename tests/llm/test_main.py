from tastewire.llm.__main__ import main
from tastewire.llm.token_shards import TokenShards
from tests.compare import collect_rows
from tests.llm.corpora import TextGenerator, documents


def test_cli_commands_can_be_chained(spark, tmp_path):
    def run_command(operator, source, target, *options):
        main([operator, str(tmp_path / source), str(tmp_path / target), *options])

    rows = [(doc_id, TextGenerator(doc_id).text()) for doc_id in range(6)]
    documents(spark, [*rows, (9, "too short.")]).write.parquet(str(tmp_path / "raw"))
    run_command("clean", "raw", "clean")
    run_command("shuffle", "clean", "shuffled", "--shards", "2")
    run_command("encode", "shuffled", "ids")
    run_command("decode", "ids", "texts")
    assert collect_rows(spark.read.parquet(str(tmp_path / "texts")).drop("ids")) == rows
    run_command("pack-tokens", "clean", "tokens", "--end-id", "50256")
    assert collect_rows(
        TokenShards(spark, str(tmp_path / "tokens")).counts([50256])
    ) == [(50256, 6)]
