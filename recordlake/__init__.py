"""recordlake: keyed REST filings turned into clean, typed Spark tables.

The library reads lists of company keys, plans and sends one request per key
and date range, classifies and stores every reply, flattens the JSON records
into a bronze layer, promotes it to silver, curates typed gold rows and loads
them into a serving table.  Around that flow sit audits (invalid document
numbers, duplicates, reconciliations), fetch-history reports, schema-drift
reports, sketches and Structured Streaming versions of the reply jobs.

Every operator is a ``DataFrame -> DataFrame`` function or a ``Column``
expression, so plans stay declarative and Catalyst decides how to run them.
"""

__version__ = "0.1.0"
