"""``DataFrame -> DataFrame`` operators over purchase events; compose with ``df.transform``."""
