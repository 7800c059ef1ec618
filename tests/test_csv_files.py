"""CSV files give back what was written, also where values hold line breaks and quotes."""

import random
from parcelcast.sources import csv_files


def test_null_tokens_and_types(spark, tmp_path):
    folder = tmp_path / "files"
    folder.mkdir()
    (folder / "a.csv").write_text('num,text,yes,odd,day,quoted\nNA,None,Y,1d,2020-01-01,"a ""x"", b"\n3.5,brick,N,2f,2020-01-02,c\n')
    frame = csv_files.read_csv(spark, str(folder))
    assert [t for _, t in frame.dtypes] == ["double", "string", "string", "string", "string", "string"]
    assert [tuple(r) for r in frame.collect()] == [(None, None, "Y", "1d", "2020-01-01", 'a "x", b'), (3.5, "brick", "N", "2f", "2020-01-02", "c")]
