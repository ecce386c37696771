"""Column expressions: VCF parsing, allele coding, binning and statistics."""
