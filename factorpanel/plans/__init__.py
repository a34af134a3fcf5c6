"""Stage pipelines that store their tables, the named queries over a folder of landed
tables, the stage runner and the reference SQL used by the tests."""
