"""Jobs that build and update stored tables. Each can be safely interrupted and rerun.

``out`` is the output path for a job's tables. It defaults to a new directory under the session's
checkpoint directory.
"""
