import json
import os

import pytest

from cardsieve.llm.__main__ import COMMANDS, main
from cardsieve.llm.token_files import read_tokens
from tests.llm.support import make_corpus, generate_text


@pytest.mark.parametrize("job", COMMANDS)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__.replace("_", "-"), "--help"])
    assert "--input" in capsys.readouterr().out


def test_commands_can_be_chained(spark, tmp_path):
    def run_command(command, source, target, *extra_args):
        main(
            [
                command,
                "--input",
                f"{tmp_path}/{source}",
                "--output",
                f"{tmp_path}/{target}",
                *extra_args,
            ]
        )

    make_corpus(
        spark, [(n, generate_text(n, 20), "de" if n == 3 else "en") for n in range(4)]
    ).write.parquet(f"{tmp_path}/raw")
    spark.createDataFrame(
        [(7, generate_text(1, 5))], ["item_id", "text"]
    ).write.parquet(f"{tmp_path}/items")
    run_command("decontaminate", "raw", "clean", "--benchmark", f"{tmp_path}/items")
    run_command(
        "mix-sources",
        "clean",
        "mixed",
        "--settings",
        json.dumps({"weights": {"*/de": 0}, "total_tokens": 80}),
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    run_command(
        "export-tokens",
        "mixed",
        "tokens",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "50256",
    )
    assert sorted(
        row.doc_id for row in read_tokens(spark, f"{tmp_path}/tokens").collect()
    ) == [0, 0, 2, 2]
