import re
from pathlib import Path

README = (Path(__file__).resolve().parents[1] / "README.md").read_text()


def test_readme_python_examples_run(spark, small_dir, tmp_path, capsys):
    examples = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec("\n".join(examples), {"data_dir": small_dir, "output_dir": str(tmp_path)})
    assert capsys.readouterr().out.count("validation") == len(examples) == 2
