"""Column expressions used by the operators; all run inside the JVM."""

from tidemark.functions.binning import bin_code, equal_width_edge
from tidemark.functions.casting import lenient_float, plain_number_text
from tidemark.functions.encoding import codebook_code
from tidemark.functions.hashing import md5_bucket32, uniform_draw, gaussian_draw

__all__ = [
    "bin_code", "equal_width_edge", "lenient_float", "plain_number_text",
    "codebook_code", "md5_bucket32", "uniform_draw", "gaussian_draw",
    
]
