"""End-to-end plans over a folder of landed tables.

Every public function here takes ``(spark, folder)`` (plus optional
parameters) and returns a DataFrame; jobs that publish files take output
folders, defaulting to fresh folders under the session's checkpoint folder.
"""
