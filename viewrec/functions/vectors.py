"""Column expressions for factor vectors, computed in double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to this width, an unrolled sum fits the JVM's JIT method size limit and is faster than a higher-order function.
MAX_UNROLLED_WIDTH = 32


def require_width(vector_col: str, width: int) -> Column:
    """Return the vector column unchanged, failing the job if a vector's length differs from `width`."""
    width_error = F.raise_error(f"every vector must have {width} elements")
    return F.when(F.array_size(vector_col) != width, width_error).otherwise(
        F.col(vector_col)
    )


def dot(left: str, right: str, width: int | None = None) -> Column:
    """Return the dot product of two vector columns, or null if either is null. Pass `width` to speed it up."""
    if width and width <= MAX_UNROLLED_WIDTH:
        return F.expr(
            " + ".join(
                f"double(get({left}, {i})) * get({right}, {i})" for i in range(width)
            )
        )
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def divide_vector(vector: Column | str, divisor: Column) -> Column:
    """Divide each element of the vector by `divisor`."""
    return F.transform(vector, lambda element: element.cast("double") / divisor)
