import pyarrow.parquet as pq

from kickstand.llm import __main__ as command_line
from tests.llm.helpers import write_table


def test_cli_writes_job_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    # A synthetic conversation.
    turns = [(1, 1, "assistant", "Two."), (1, 0, "user", "Any near?")]
    data_dir = write_table(tmp_path, "conversations", turns)
    command_line.main(["training_conversations", data_dir, str(tmp_path / "out")])
    (row,) = pq.read_table(tmp_path / "out").to_pylist()
    assert row["formatted"] == "<s>[INST]Any near?[/INST][ANSWER]Two.</s>"
    assert row["loss_spans"] == [{"start": 33, "length": 4}]
