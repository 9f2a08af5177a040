import pyarrow as pa
import pyarrow.parquet as pq

from planwright.cli import main
from planwright.llm.__main__ import COMMANDS
from tests.llm.corpus import write_corpus


def test_commands_read_data_dir_and_write_output(spark, tmp_path):
    pages = [(1, "http://casino.example/", "<p>a</p>")]
    data_dir = write_corpus(tmp_path, documents=[(1, "one two")], pages=pages)
    labelled_urls = {
        "url": ["http://casino.example/", "http://museum.example/"],
        "blocked": [True, False],
    }
    pq.write_table(pa.table(labelled_urls), tmp_path / "labelled_urls.parquet")

    for command, column, expected in [
        (["filter-urls"], "verdict", "block"),
        (["count-tokens"], "n_tokens", 2),
        (["write-shards", "--folder", f"{tmp_path}/shards"], "n_tokens", 3),
        (["write-archive", "--folder", f"{tmp_path}/archive"], "page_id", 1),
    ]:
        main(
            [*command, "--data-dir", data_dir, "--output", f"{tmp_path}/{command[0]}"],
            COMMANDS,
        )
        assert pq.read_table(tmp_path / command[0])[column].to_pylist() == [expected]
