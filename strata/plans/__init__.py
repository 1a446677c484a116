"""Jobs as functions of ``(spark, folder)``, batch publishing, and the
reference SQL that states what each exact job returns."""
