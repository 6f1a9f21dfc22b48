"""Ready-made queries over a data folder.

Each query is a function of a session and the folder; it reads the feeds, applies the library's
operators with the standard rules, and returns money as doubles. Queries that write take an
optional `output_dir`, in which they touch only subfolders of their own; without it they use a
scratch folder that lasts as long as the application.

Beside most queries lies a `.sql` file that states the same result in plain SQL.
"""
