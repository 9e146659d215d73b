"""The streaming jobs: functions of a session and a data folder whose tables gain files over time.

Each keeps its tables and its checkpoints in ``output_dir`` and returns their content once it has caught up. Run
again on the same folder it resumes, and no row is lost or counted twice. None uses a watermark, because a row counts
however late it comes.
"""
