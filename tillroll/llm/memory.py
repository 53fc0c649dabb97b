"""Release unused native memory held by the driver JVM."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def release_native_memory(spark: SparkSession) -> bool:
    """Trim the driver JVM's native heap, releasing freed memory to the OS. Return whether the JVM supports this.

    Planning hundreds of jobs causes heavy JIT compilation, and the C allocator retains a few hundred megabytes of the
    compiler's scratch space. This counts against the container memory limit and is not reclaimed by garbage collection.
    """
    java_lang = spark._jvm.java.lang
    new_array = spark.sparkContext._gateway.new_array
    arguments = new_array(java_lang.Object, 4)
    arguments[0] = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # The platform MBean server's class is not accessible, so look up the method on its public interface.
    methods = java_lang.Class.forName(
        "javax.management.MBeanServerConnection"
    ).getMethods()
    invoke_method = next(method for method in methods if method.getName() == "invoke")
    try:
        invoke_method.invoke(
            java_lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JJavaError:
        return False
    return True
