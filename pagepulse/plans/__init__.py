"""Jobs: each takes (spark, folder of source tables) and returns its result DataFrame.

Jobs that publish a table write it under the session's shared working folder
(``spark.checkpoint.dir``) and return the table as read back.
"""
