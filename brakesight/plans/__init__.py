"""The batch jobs: functions of a session and a data folder that return a DataFrame.

A job that stores something takes an ``output_dir``; without one it writes to a new folder in the cluster's shared
folder. Throughout, a sensor value that is null, NaN or infinite is a gap, and so is a text that is null, '', 'na' or
'NA'. A sensor is numeric if it has a reading other than 0 and 1. Repeated rows count unless a job says otherwise.

Beside each module, ``<module>_sql`` states its results in DuckDB SQL, as a specification that the tests run.
"""
