"""The files of tuning trials, with searches made up for the test."""

from fleetspark.sources import trials as TR


def test_several_tasks_write_the_files_of_many_searches(spark, tmp_path):
    columns = "trial_id int, search_id int, trial_index int, hidden_layers string, learning_rate double, dropout_rate double, metric string, score double"
    raw = spark.createDataFrame([(i, i // 2, i % 2, "(8, 4)", 0.1, 0.2, "auc", i / 80) for i in range(80)], columns)
    TR.write_trials_csv(TR.trials_table(raw), str(tmp_path / "out"))
    files = list((tmp_path / "out").glob("search_id=*/*.csv"))
    assert len(files) == len({file.parent for file in files}) == 40
    # The number after "part" is that of the task.
    assert len({file.name.split("-")[1] for file in files}) > 4
    found = {(row.search_id, row.trial_index): row.score for row in TR.read_trials_csv(spark, str(tmp_path / "out")).collect()}
    assert found == {(i // 2, i % 2): i / 80 for i in range(80)}
