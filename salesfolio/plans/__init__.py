"""Jobs that write tables: the daily run, loads, exports and incremental maintenance.

Each job writes its tables to an ``output`` folder. If none is given, it does a trial run into a scratch
folder that exists for the lifetime of the Spark application.
"""
