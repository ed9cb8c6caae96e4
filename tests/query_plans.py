"""Reading physical plans."""

import contextlib
import io


def physical_plan(frame):
    with contextlib.redirect_stdout(io.StringIO()) as text:
        frame.explain("formatted")
    return text.getvalue()
