"""End-to-end jobs, each available as a Python function and a ``python -m genofeat`` subcommand.

Each job module declares its CLI options in ``add_arguments``. Its ``run`` function executes the job
and returns the output directory.
"""
