"""Jobs over a folder of landed tables: each function takes (spark, data_dir),
reads the tables it needs and returns its result as a DataFrame. Jobs that
store outputs write them under a fresh folder of the session's checkpoint root.
"""
